SELECT DISTINCT id_books, id_categories
FROM books_links
WHERE id_categories IN (SELECT id FROM lookups WHERE kind = 'category')
