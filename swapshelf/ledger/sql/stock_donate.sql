WITH vetted AS (
    SELECT *,
           bool_and((id_books IS NULL OR id_books IN (SELECT id FROM books))
                    AND (id_users IS NULL OR id_users IN (SELECT id FROM users)))
               OVER (PARTITION BY statement_id) AS ok
    FROM (SELECT DISTINCT * FROM stock_requests WHERE op = 'donate')
)
SELECT seq, ok,
       CASE WHEN ok THEN (SELECT coalesce(max(id), 0) FROM books_on_stock)
                         + row_number() OVER (PARTITION BY ok ORDER BY seq) END AS id,
       id_books,
       id_users AS received_from,
       CASE WHEN ok THEN TIMESTAMP '2021-03-01' END AS registred_at
FROM vetted
