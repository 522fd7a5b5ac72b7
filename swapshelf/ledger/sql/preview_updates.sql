WITH updates AS (SELECT * FROM stock_requests WHERE op IN ('reserve', 'issue')),
latest AS (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY id_copy, op ORDER BY seq DESC) = 1
)
SELECT s.id, s.id_books, s.received_from, s.registred_at,
       if(EXISTS (FROM updates u
                  WHERE u.id_copy = s.id AND u.id_users
                      IS DISTINCT FROM if(u.op = 'issue', s.received_by, s.reserved_by)),
          TIMESTAMP '2021-03-01', s.updated_at) AS updated_at,
       if(r.seq IS NULL, s.reserved_by, r.id_users) AS reserved_by,
       if(i.seq IS NULL, s.received_by, i.id_users) AS received_by
FROM books_on_stock s
LEFT JOIN latest r ON r.id_copy = s.id AND r.op = 'reserve'
LEFT JOIN latest i ON i.id_copy = s.id AND i.op = 'issue'
WHERE s.id IN (SELECT id_copy FROM updates)
