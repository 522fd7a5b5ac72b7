SELECT id_books, string_agg(name_language, ', ' ORDER BY name_language) AS languages
FROM {{catalog/title_languages}}
GROUP BY id_books
