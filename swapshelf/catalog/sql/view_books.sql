SELECT b.id, b.name_book, b.isbn, b.anotation, b.publish_year,
       p.entry_name AS name_publisher,
       (SELECT string_agg(e.entry_name, ', ' ORDER BY e.entry_name)
        FROM {{catalog/title_categories}} c JOIN lookups e ON e.id = c.id_categories
        WHERE c.id_books = b.id) AS category,
       a.author,
       (SELECT string_agg(name_language, ', ' ORDER BY name_language)
        FROM {{catalog/title_languages}} l
        WHERE l.id_books = b.id) AS language,
       b.book_count
FROM books b
LEFT JOIN lookups p ON p.id = b.id_publishers AND p.kind = 'publisher'
LEFT JOIN {{catalog/author_lists}} a ON a.id_books = b.id
ORDER BY b.id
