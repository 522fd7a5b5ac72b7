SELECT id AS user_id,
       'Пользователь: ' || last_name || ' ' || first_name AS comments,
       'ID: ' || id AS book,
       NULL::VARCHAR AS book_author
FROM users
UNION
SELECT c.id_users, c.user_comment, b.name_book, a.author
FROM users_comments c
JOIN users u ON u.id = c.id_users
JOIN books b ON b.id = c.id_books
LEFT JOIN {{catalog/author_lists}} a ON a.id_books = b.id
