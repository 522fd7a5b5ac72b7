SELECT 'user' AS entity, member AS id, points AS counter
FROM {{ledger/member_accounts}}
WHERE given + taken > 0
UNION ALL
SELECT 'book', id_books, count(*) - count(received_by)
FROM books_on_stock
WHERE id_books IS NOT NULL
GROUP BY id_books
