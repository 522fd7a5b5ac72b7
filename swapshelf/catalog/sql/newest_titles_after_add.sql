WITH added AS (SELECT * FROM {{catalog/vetted_additions}} WHERE reason IS NULL),
all_books AS (
    SELECT * FROM books
    UNION ALL BY NAME
    SELECT book_id AS id, name_book, isbn, anotation, publish_year, id_publishers FROM added
),
all_links AS (
    SELECT * FROM books_links
    UNION ALL
    SELECT book_id, id_authors, id_categories, id_languages FROM added
)
SELECT * EXCLUDE (book_count)
FROM (
    WITH books AS (SELECT * FROM all_books), books_links AS (SELECT * FROM all_links)
    SELECT * FROM {{catalog/view_books}}
)
ORDER BY id DESC
LIMIT 20
