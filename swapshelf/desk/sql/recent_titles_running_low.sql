SELECT id, name_book, publish_year, book_count
FROM books
WHERE publish_year BETWEEN 2012 AND 2021 AND book_count <= 1 AND name_book <> 'Без названия'
