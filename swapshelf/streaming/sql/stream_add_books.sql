SELECT book_id, request_id, name_book, publish_year, id_publishers, id_authors, id_categories,
       id_languages
FROM {{catalog/vetted_additions}}
WHERE reason IS NULL
