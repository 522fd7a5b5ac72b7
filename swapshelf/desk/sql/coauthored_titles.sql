SELECT id_books, count(DISTINCT id_authors) AS authors
FROM books_links
GROUP BY id_books
HAVING count(DISTINCT id_authors) > 1
