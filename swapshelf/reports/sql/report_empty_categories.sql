SELECT entry_name AS name_category, id
FROM lookups e
WHERE kind = 'category' AND NOT EXISTS (FROM books_links WHERE id_categories = e.id)
