WITH touched AS {{ledger/preview_updates}},
merged AS (
    SELECT * FROM books_on_stock ANTI JOIN touched USING (id) UNION ALL SELECT * FROM touched
)
SELECT *
FROM (WITH books_on_stock AS (SELECT * FROM merged) SELECT * FROM {{ledger/recounts}})
WHERE entity = 'book' AND id IN (SELECT id_books FROM touched)
   OR entity = 'user' AND id IN (SELECT received_by FROM touched)
