SELECT e.id, e.entry_name AS name_language, count(s.id) AS on_hand
FROM lookups e
LEFT JOIN {{catalog/title_languages}} l ON l.id_languages = e.id
LEFT JOIN books_on_stock s ON s.id_books = l.id_books AND s.received_by IS NULL
WHERE e.kind = 'language'
GROUP BY ALL
