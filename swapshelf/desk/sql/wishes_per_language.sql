SELECT id_languages AS id, name_language, count(DISTINCT (id_users, id_books)) AS wishes
FROM users_wishlists
JOIN {{catalog/title_languages}} USING (id_books)
GROUP BY ALL
