WITH offered AS (
    SELECT row_no,
           cell['id_users']::BIGINT AS id_users,
           cell['id_books']::BIGINT AS id_books,
           cell['rating'] AS rating,
           cell['created_at']::TIMESTAMP AS created_at,
           cell['updated_at']::TIMESTAMP AS updated_at
    FROM {{loading/vetted_tuples}}
    WHERE target_table = 'books_rating' AND outcome IN ('loaded', 'duplicate')
),
winners AS (
    SELECT * FROM offered QUALIFY row_no = max(row_no) OVER (PARTITION BY id_users, id_books)
),
paired AS (
    SELECT id_users, id_books, s AS kept, w AS offer,
           CASE WHEN s.id_users IS NULL THEN 'insert'
                WHEN w.row_no IS NOT NULL AND w.rating IS DISTINCT FROM s.rating THEN 'update'
                ELSE 'keep' END AS action
    FROM (SELECT DISTINCT * FROM books_rating) s
    FULL JOIN winners w USING (id_users, id_books)
)
SELECT id_users, id_books,
       if(action = 'keep', kept.rating, offer.rating) AS rating,
       if(action = 'insert', offer.created_at, kept.created_at) AS created_at,
       if(action = 'keep', kept.updated_at, offer.updated_at) AS updated_at,
       action
FROM paired
