SELECT 'categories' AS table_name, 2 AS column_count, count(*) AS row_count
FROM lookups WHERE kind = 'category'
UNION ALL SELECT 'languages', 2, count(*) FROM lookups WHERE kind = 'language'
UNION ALL SELECT 'publishers', 3, count(*) FROM lookups WHERE kind = 'publisher'
UNION ALL SELECT 'authors', 4, count(*) FROM authors
UNION ALL SELECT 'users', 10, count(*) FROM users
UNION ALL SELECT 'books', 9, count(*) FROM books
UNION ALL SELECT 'books_on_stock', 7, count(*) FROM books_on_stock
UNION ALL SELECT 'users_comments', 6, count(*) FROM users_comments
UNION ALL SELECT 'users_wishlists', 5, count(DISTINCT (id_users, id_books)) FROM users_wishlists
UNION ALL SELECT 'books_rating', 5, count(DISTINCT (id_users, id_books)) FROM books_rating
UNION ALL SELECT 'books_authors', 2, count(DISTINCT (id_books, id_authors))
FROM books_links WHERE id_authors IS NOT NULL
UNION ALL SELECT 'books_categories', 2, count(DISTINCT (id_books, id_categories))
FROM books_links WHERE id_categories IS NOT NULL
UNION ALL SELECT 'books_languages', 2, count(DISTINCT (id_books, id_languages))
FROM books_links WHERE id_languages IS NOT NULL
UNION ALL SELECT 'books_photos', 5, 0
