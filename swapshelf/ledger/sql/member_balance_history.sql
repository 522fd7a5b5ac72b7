WITH movements (id_copy, kind, user_id, moved_at, step) AS (
    SELECT id, 'give', received_from, registred_at, 1 FROM books_on_stock
    UNION ALL SELECT id, 'take', received_by, updated_at, -1 FROM books_on_stock
)
SELECT id_copy, kind, user_id, moved_at,
       row_number() OVER account AS entry_no,
       (sum(step) OVER account)::BIGINT AS balance,
       greatest(sum(step) OVER account, 0)::BIGINT AS points
FROM movements
WHERE user_id IS NOT NULL
WINDOW account AS (PARTITION BY user_id ORDER BY moved_at NULLS FIRST, kind, id_copy)
