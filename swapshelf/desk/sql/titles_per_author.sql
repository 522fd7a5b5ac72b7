SELECT a.id AS id_authors, a.last_name || ' ' || a.first_name AS name,
       count(DISTINCT l.id_books) AS titles
FROM authors a
LEFT JOIN books_links l ON l.id_authors = a.id
GROUP BY ALL
