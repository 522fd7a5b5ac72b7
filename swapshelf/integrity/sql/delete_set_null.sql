WITH gone AS {{integrity/deleted_id_lists}},
copies AS (SELECT * FROM books_on_stock, gone WHERE (received_by IN members) IS NOT TRUE)
SELECT 'books_on_stock' AS table_name, id AS row_id, 'id_books' AS column_name,
       id_books AS old_value, updated_at
FROM copies WHERE id_books IN titles
UNION ALL
SELECT 'books_on_stock', id, 'received_from', received_from, updated_at
FROM copies WHERE received_from IN members
UNION ALL
SELECT 'books_on_stock', id, 'reserved_by', reserved_by, updated_at
FROM copies WHERE reserved_by IN members
UNION ALL
SELECT 'users_comments', id, 'id_users', id_users, updated_at
FROM users_comments, gone WHERE id_users IN members AND (id_books IN titles) IS NOT TRUE
UNION ALL
SELECT 'books', id, 'id_publishers', id_publishers, updated_at
FROM books, gone WHERE id_publishers IN publishers AND (id IN titles) IS NOT TRUE
