SELECT id, name_book || ' (' || nullif(publish_year, 0) || '), ISBN ' || nullif(isbn, '') AS citation
FROM books
