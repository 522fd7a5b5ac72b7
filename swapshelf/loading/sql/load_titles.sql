SELECT row_no, outcome, id,
       loaded['name_book'] AS name_book,
       loaded['isbn'] AS isbn,
       loaded['anotation'] AS anotation,
       loaded['publish_year']::INTEGER AS publish_year,
       loaded['book_count']::INTEGER AS book_count,
       loaded['id_publishers']::BIGINT AS id_publishers,
       loaded['created_at']::TIMESTAMP AS created_at,
       loaded['updated_at']::TIMESTAMP AS updated_at
FROM {{loading/vetted_tuples}}
WHERE target_table = 'books'
