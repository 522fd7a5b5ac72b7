SELECT id_authors AS author_id,
       count(*) AS rated_titles,
       sum(votes)::BIGINT AS votes,
       round_even(sum(legacy) / count(*), 0) / 100 AS total_rating
FROM (SELECT DISTINCT id_books, id_authors FROM books_links)
JOIN {{catalog/title_ratings}} USING (id_books)
WHERE id_authors IN (SELECT id FROM authors)
GROUP BY id_authors
