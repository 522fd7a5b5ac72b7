WITH leavers AS (SELECT unnest(members) AS id FROM {{integrity/deleted_id_lists}}),
remaining AS (SELECT s.* FROM books_on_stock s ANTI JOIN leavers ON leavers.id = s.received_by),
after_delete AS (
    WITH books_on_stock AS (SELECT * FROM remaining)
    SELECT * FROM {{ledger/user_points}}
)
SELECT id AS user_id,
       earlier.given - after_delete.given AS copies_lost,
       earlier.points AS points_before,
       after_delete.points AS points_after
FROM {{ledger/user_points}} earlier
JOIN after_delete USING (id)
ANTI JOIN leavers USING (id)
WHERE earlier.given > after_delete.given
