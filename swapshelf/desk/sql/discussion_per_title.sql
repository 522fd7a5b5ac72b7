SELECT b.id AS title_id, count(c.id) AS comments, max(c.created_at) AS last_comment_at
FROM books b
LEFT JOIN users_comments c ON c.id_books = b.id
GROUP BY b.id
