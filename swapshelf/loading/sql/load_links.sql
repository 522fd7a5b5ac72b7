SELECT row_no, target_table, outcome,
       loaded['id_books']::BIGINT AS id_books,
       loaded['id_' || target_table[7:]]::BIGINT AS linked_id
FROM {{loading/vetted_tuples}}
WHERE target_table IN ('books_authors', 'books_categories', 'books_languages')
