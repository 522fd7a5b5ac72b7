SELECT b.id, b.name_book, p.entry_name AS name_publisher
FROM books b
JOIN lookups p ON p.id = b.id_publishers AND p.kind = 'publisher'
