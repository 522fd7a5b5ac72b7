SELECT l.id_authors,
       string_agg(DISTINCT name_publisher, ', ' ORDER BY name_publisher) AS publishers
FROM books_links l
JOIN {{desk/titles_with_publisher}} t ON t.id = l.id_books
WHERE l.id_authors IS NOT NULL
GROUP BY l.id_authors
