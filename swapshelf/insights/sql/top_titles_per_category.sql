WITH rated AS (
    SELECT id_books,
           count(corrected_score) AS votes,
           sum(corrected_score) / count(corrected_score) AS mean_score
    FROM {{desk/scored_votes}}
    GROUP BY id_books
)
SELECT id_categories,
       (row_number() OVER ranking)::INTEGER AS place,
       id_books, votes, mean_score, on_hand
FROM rated
JOIN {{catalog/title_categories}} USING (id_books)
JOIN {{ledger/book_on_hand}} stock ON stock.id = id_books
WHERE votes >= 5 AND on_hand > 0
WINDOW ranking AS (PARTITION BY id_categories ORDER BY mean_score DESC, votes DESC, id_books)
QUALIFY place <= 10
