WITH mentions (table_name, column_name, parent, id) AS (
    SELECT 'books_on_stock', 'received_from', 'member', received_from FROM books_on_stock
    UNION ALL SELECT 'books_on_stock', 'reserved_by', 'member', reserved_by FROM books_on_stock
    UNION ALL SELECT 'books_on_stock', 'received_by', 'member', received_by FROM books_on_stock
    UNION ALL SELECT 'books_on_stock', 'id_books', 'title', id_books FROM books_on_stock
    UNION ALL SELECT 'users_wishlists', 'id_users', 'member', id_users FROM users_wishlists
    UNION ALL SELECT 'users_wishlists', 'id_books', 'title', id_books FROM users_wishlists
    UNION ALL SELECT 'books_rating', 'id_users', 'member', id_users FROM books_rating
    UNION ALL SELECT 'books_rating', 'id_books', 'title', id_books FROM books_rating
    UNION ALL SELECT 'users_comments', 'id_users', 'member', id_users FROM users_comments
    UNION ALL SELECT 'users_comments', 'id_books', 'title', id_books FROM users_comments
    UNION ALL SELECT 'books_links', 'id_books', 'title', id_books FROM books_links
    UNION ALL SELECT 'books_links', 'id_authors', 'author', id_authors FROM books_links
    UNION ALL SELECT 'books_links', 'id_categories', 'category', id_categories FROM books_links
    UNION ALL SELECT 'books_links', 'id_languages', 'language', id_languages FROM books_links
    UNION ALL SELECT 'books', 'id_publishers', 'publisher', id_publishers FROM books
),
parents (parent, id) AS (
    SELECT kind, id FROM lookups
    UNION ALL SELECT 'member', id FROM users
    UNION ALL SELECT 'title', id FROM books
    UNION ALL SELECT 'author', id FROM authors
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM mentions
ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
