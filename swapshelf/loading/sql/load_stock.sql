WITH copies AS (
    SELECT row_no, outcome, id,
           loaded['id_books']::BIGINT AS id_books,
           loaded['received_from']::BIGINT AS received_from,
           loaded['registred_at']::TIMESTAMP AS registred_at,
           loaded['updated_at']::TIMESTAMP AS updated_at,
           loaded['reserved_by']::BIGINT AS reserved_by,
           loaded['received_by']::BIGINT AS received_by
    FROM {{loading/vetted_tuples}}
    WHERE target_table = 'books_on_stock'
),
counts AS (
    SELECT id_books, count(*) AS book_count
    FROM (SELECT id_books FROM books_on_stock UNION ALL SELECT id_books FROM copies)
    GROUP BY id_books
)
SELECT copies.*, book_count FROM copies LEFT JOIN counts USING (id_books)
