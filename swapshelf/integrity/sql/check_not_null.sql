SELECT 'authors' AS table_name, 'last_name' AS column_name, id AS row_id
FROM authors WHERE last_name IS NULL
UNION SELECT 'authors', 'first_name', id FROM authors WHERE first_name IS NULL
UNION SELECT 'users', 'last_name', id FROM users WHERE last_name IS NULL
UNION SELECT 'users', 'first_name', id FROM users WHERE first_name IS NULL
UNION SELECT 'users', 'books_count', id FROM users WHERE books_count IS NULL
UNION SELECT 'users', 'e_mail', id FROM users WHERE e_mail IS NULL
UNION SELECT 'users', 'user_password_hash', id FROM users WHERE user_password_hash IS NULL
UNION SELECT 'books', 'name_book', id FROM books WHERE name_book IS NULL
UNION SELECT 'books', 'publish_year', id FROM books WHERE publish_year IS NULL
UNION SELECT 'books', 'book_count', id FROM books WHERE book_count IS NULL
UNION SELECT 'books_links', 'link', id_books FROM books_links
WHERE id_authors IS NULL AND id_categories IS NULL AND id_languages IS NULL
