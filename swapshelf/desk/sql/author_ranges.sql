WITH written AS (
    SELECT DISTINCT a.id_authors, e.id, e.entry_name, l.id_languages, l.name_language
    FROM books_links a
    JOIN {{catalog/title_categories}} c USING (id_books)
    JOIN {{catalog/title_languages}} l USING (id_books)
    JOIN lookups e ON e.id = c.id_categories
    WHERE a.id_authors IS NOT NULL
),
items AS (
    SELECT id_authors,
           entry_name || ' (' || string_agg(name_language, ', ' ORDER BY name_language) || ')'
               AS item
    FROM written
    GROUP BY id_authors, id, entry_name
)
SELECT id_authors, string_agg(item, '; ' ORDER BY item) AS shelves FROM items GROUP BY id_authors
