WITH names AS (
    SELECT DISTINCT l.id_books, a.last_name || ' ' || a.first_name AS name
    FROM books_links l
    JOIN authors a ON a.id = l.id_authors
)
SELECT b.id, b.name_book,
       (SELECT string_agg(name, ', ' ORDER BY name) FROM names WHERE id_books = b.id) AS authors
FROM books b
QUALIFY count(name_book)
    OVER (PARTITION BY strip_accents(replace(lower(name_book), 'й', chr(1)))) > 1
