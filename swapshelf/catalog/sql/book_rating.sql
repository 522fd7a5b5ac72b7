SELECT b.id,
       coalesce(r.votes, 0) AS votes,
       r.legacy / 100 AS rating,
       r.corrected / 100 AS rating_corrected
FROM books b
LEFT JOIN {{catalog/title_ratings}} r ON r.id_books = b.id
