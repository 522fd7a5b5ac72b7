SELECT e.id, e.entry_name AS name_category, sum(w.wish_count)::BIGINT AS total
FROM (SELECT DISTINCT * FROM users_wishlists) w
JOIN {{catalog/title_categories}} c USING (id_books)
JOIN lookups e ON e.id = c.id_categories
WHERE id_books IN (SELECT id FROM books)
GROUP BY ALL
ORDER BY total DESC NULLS LAST, e.id
LIMIT 3
