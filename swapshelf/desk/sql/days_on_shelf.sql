SELECT id, TIMESTAMP '2021-03-01' AS counted_at, date_sub('day', registred_at, counted_at) AS days
FROM books_on_stock
WHERE received_by IS NULL
