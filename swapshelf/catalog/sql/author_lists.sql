SELECT l.id_books,
       string_agg(a.last_name || ' ' || a.first_name, ', '
                  ORDER BY a.last_name || ' ' || a.first_name) AS author
FROM (SELECT DISTINCT id_books, id_authors FROM books_links) l
JOIN authors a ON a.id = l.id_authors
GROUP BY l.id_books
