WITH demand AS (
    SELECT id_books, sum(wish_count)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM users_wishlists)
    WHERE id_users IN (SELECT id FROM users WHERE date_of_birth > DATE '1981-03-01')
    GROUP BY id_books
)
SELECT b.id, b.name_book, a.author, demand.total
FROM demand
JOIN books b ON b.id = demand.id_books
LEFT JOIN {{catalog/author_lists}} a USING (id_books)
WHERE total > 1
ORDER BY total DESC, b.id
