WITH updated AS (SELECT * FROM {{ledger/preview_updates}}),
copies (title, donor, reserver, taker) AS (
    SELECT id_books, received_from, reserved_by, received_by
    FROM (SELECT * FROM books_on_stock ANTI JOIN updated USING (id) UNION ALL SELECT * FROM updated)
    UNION ALL
    SELECT id_books, received_from, NULL, NULL FROM {{ledger/stock_donate}} WHERE ok
),
entries (account, id, amount) AS (
    SELECT 'points', donor, 1 FROM copies
    UNION ALL SELECT 'points', taker, -1 FROM copies
    UNION ALL SELECT 'reserved', reserver, 1 FROM copies WHERE reserver IS DISTINCT FROM taker
    UNION ALL SELECT 'on_hand', title, 1 FROM copies WHERE taker IS NULL
)
SELECT account, id, sum(amount)::BIGINT AS total
FROM entries
WHERE id IS NOT NULL
GROUP BY account, id
HAVING total <> 0
