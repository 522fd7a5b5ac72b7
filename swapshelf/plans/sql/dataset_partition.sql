WITH entries (account, id, amount) AS (
    SELECT 'points', received_from, 1 FROM books_on_stock
    UNION ALL SELECT 'points', received_by, -1 FROM books_on_stock
    UNION ALL SELECT 'on_hand', id_books, 1 FROM books_on_stock WHERE received_by IS NULL
    UNION ALL SELECT 'reserved', reserved_by, 1 FROM books_on_stock
              WHERE reserved_by IS DISTINCT FROM received_by
),
totals AS (SELECT id FROM entries WHERE id IS NOT NULL GROUP BY account, id HAVING sum(amount) <> 0)
SELECT 'authors' AS table_name, count(*) AS row_count, max(id) AS highest_id FROM authors
UNION ALL SELECT 'users', count(*), max(id) FROM users
UNION ALL SELECT 'books', count(*), max(id) FROM books
UNION ALL SELECT 'books_on_stock', count(*), max(id) FROM books_on_stock
UNION ALL SELECT 'ledger_totals', count(*), max(id) FROM totals
