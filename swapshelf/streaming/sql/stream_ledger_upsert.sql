WITH latest AS (
    SELECT id_copy AS id, max(requested_at) AS requested_at
    FROM stock_requests
    WHERE op IN ('reserve', 'issue')
    GROUP BY id_copy
)
SELECT * FROM books_on_stock ANTI JOIN latest USING (id)
UNION ALL
SELECT id, s.id_books, s.received_from, s.registred_at, greatest(s.updated_at, requested_at),
       merged.reserved_by, merged.received_by
FROM books_on_stock s
JOIN latest USING (id)
JOIN {{ledger/preview_updates}} merged USING (id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM books_on_stock) + row_number() OVER (ORDER BY seq),
       id_books, id_users, requested_at, requested_at, NULL, NULL
FROM (SELECT DISTINCT * FROM stock_requests WHERE op = 'donate')
