SELECT 'lookups' AS table_name, 'entry_name' AS column_name, id AS id_a, NULL::BIGINT AS id_b
FROM lookups WHERE length(entry_name) > if(kind = 'category', 255, 150)
UNION SELECT 'authors', 'last_name', id, NULL FROM authors WHERE length(last_name) > 100
UNION SELECT 'authors', 'first_name', id, NULL FROM authors WHERE length(first_name) > 100
UNION SELECT 'users', 'last_name', id, NULL FROM users WHERE length(last_name) > 100
UNION SELECT 'users', 'first_name', id, NULL FROM users WHERE length(first_name) > 100
UNION SELECT 'users', 'male', id, NULL FROM users WHERE length(male) > 1
UNION SELECT 'users', 'e_mail', id, NULL FROM users WHERE length(e_mail) > 100
UNION SELECT 'users', 'user_password_hash', id, NULL FROM users
WHERE length(user_password_hash) > 100
UNION SELECT 'users', 'books_count', id, NULL FROM users WHERE books_count NOT BETWEEN 0 AND 65535
UNION SELECT 'books', 'name_book', id, NULL FROM books WHERE length(name_book) > 255
UNION SELECT 'books', 'isbn', id, NULL FROM books WHERE length(isbn) > 20
UNION SELECT 'books', 'anotation', id, NULL FROM books WHERE strlen(anotation) > 65535
UNION SELECT 'books', 'book_count', id, NULL FROM books WHERE book_count NOT BETWEEN 0 AND 65535
UNION SELECT 'books', 'publish_year', id, NULL FROM books
WHERE publish_year <> 0 AND publish_year NOT BETWEEN 1901 AND 2155
UNION SELECT 'users_comments', 'user_comment', id, NULL FROM users_comments
WHERE strlen(user_comment) > 65535
UNION SELECT 'users_wishlists', 'wish_count', id_users, id_books FROM users_wishlists
WHERE wish_count NOT BETWEEN 0 AND 65535
UNION SELECT 'books_rating', 'rating', id_users, id_books FROM books_rating
WHERE rating NOT IN ('Awfull', 'Bad', 'Normal', 'Good', 'Perfect')
