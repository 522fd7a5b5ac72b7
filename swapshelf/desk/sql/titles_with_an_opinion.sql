SELECT id_users, id_books FROM books_rating
UNION
SELECT id_users, id_books FROM users_comments WHERE id_users IS NOT NULL AND id_books IS NOT NULL
