SELECT a.id AS author_id,
       a.last_name || ' ' || a.first_name AS author_name,
       round_even(sum(r.legacy) / count(r.legacy), 0) / 100 AS total_rating
FROM (SELECT DISTINCT id_books, id_authors FROM books_links) l
JOIN authors a ON a.id = l.id_authors
LEFT JOIN {{catalog/title_ratings}} r USING (id_books)
GROUP BY ALL
ORDER BY total_rating DESC NULLS LAST, author_id
LIMIT 1
