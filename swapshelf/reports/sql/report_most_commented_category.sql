SELECT e.id, e.entry_name AS name_category, count(*) AS total_comments
FROM users_comments
JOIN {{catalog/title_categories}} c USING (id_books)
JOIN lookups e ON e.id = c.id_categories
GROUP BY ALL
ORDER BY total_comments DESC, e.id
LIMIT 1
