SELECT DISTINCT l.id_books, l.id_languages, e.entry_name AS name_language
FROM books_links l
JOIN lookups e ON e.id = l.id_languages AND e.kind = 'language'
