-- Every tuple with its outcome, its new id, and its cells by column name.
WITH parents (parent, number) AS (
    SELECT kind, id FROM lookups
    UNION ALL SELECT 'member', id FROM users
    UNION ALL SELECT 'title', id FROM books
    UNION ALL SELECT 'author', id FROM authors
),
checked AS (
    SELECT row_no,
           map_from_entries(list((column_name, value))) AS cell,
           CASE
               WHEN bool_or(mistyped) THEN 'type'
               WHEN bool_or(required AND value IS NULL) THEN 'required'
               WHEN bool_or(CASE format
                   WHEN 'id' THEN c.number < 0
                   WHEN 'count' THEN c.number NOT BETWEEN 0 AND 65535
                   WHEN 'year' THEN c.number <> 0 AND c.number NOT BETWEEN 1901 AND 2155
                   WHEN 'string' THEN length(value) > max_length
                   WHEN 'text' THEN strlen(value) > 65535
                   WHEN 'json' THEN NOT json_valid(value)
                   WHEN 'label' THEN value NOT IN ('Awfull', 'Bad', 'Normal', 'Good', 'Perfect')
               END) THEN 'domain'
               WHEN bool_or(c.parent IS NOT NULL AND value IS NOT NULL AND p.number IS NULL)
                   THEN 'reference'
               ELSE 'sound'
           END AS state
    FROM {{loading/checked_cells}} c
    LEFT JOIN parents p ON p.parent = c.parent AND p.number = c.number
    GROUP BY row_no
),
keyed AS (
    SELECT row_no, target_table, cell, coalesce(state, 'shape') AS state,
           CASE
               WHEN state IS DISTINCT FROM 'sound' THEN NULL
               WHEN target_table = 'users'
                   THEN strip_accents(replace(lower(cell['e_mail']), 'й', chr(1)))
               WHEN target_table IN ('users_wishlists', 'books_rating')
                   THEN cell['id_books']::BIGINT || '/' || cell['id_users']::BIGINT
               WHEN target_table IN ('books_authors', 'books_categories', 'books_languages')
                   THEN cell['id_books']::BIGINT || '/' || cell['id_' || target_table[7:]]::BIGINT
           END AS unique_key
    FROM (SELECT DISTINCT row_no, target_table FROM load_rows)
    LEFT JOIN checked USING (row_no)
),
stored_keys (target_table, unique_key) AS (
    SELECT 'users', strip_accents(replace(lower(e_mail), 'й', chr(1))) FROM users
    UNION SELECT 'users_wishlists', id_books || '/' || id_users FROM users_wishlists
    UNION SELECT 'books_rating', id_books || '/' || id_users FROM books_rating
    UNION SELECT 'books_authors', id_books || '/' || id_authors FROM books_links
    UNION SELECT 'books_categories', id_books || '/' || id_categories FROM books_links
    UNION SELECT 'books_languages', id_books || '/' || id_languages FROM books_links
),
last_ids (target_table, last_id) AS (
    SELECT 'users', coalesce(max(id), 0) FROM users
    UNION ALL SELECT 'books', coalesce(max(id), 0) FROM books
    UNION ALL SELECT 'authors', coalesce(max(id), 0) FROM authors
    UNION ALL SELECT 'books_on_stock', coalesce(max(id), 0) FROM books_on_stock
    UNION ALL SELECT 'users_comments', coalesce(max(id), 0) FROM users_comments
    UNION ALL SELECT 'books_photos', 0
),
vetted AS (
    SELECT k.row_no, k.target_table, k.cell,
           CASE
               WHEN state <> 'sound' THEN state
               WHEN s.unique_key IS NOT NULL OR count(k.unique_key)
                   OVER (PARTITION BY k.target_table, k.unique_key ORDER BY row_no) > 1
                   THEN 'duplicate'
               ELSE 'loaded'
           END AS outcome
    FROM keyed k
    LEFT JOIN stored_keys s ON s.target_table = k.target_table AND s.unique_key = k.unique_key
)
SELECT row_no, target_table, outcome, cell,
       if(outcome = 'loaded', cell, NULL) AS loaded,
       if(outcome = 'loaded',
          last_id + row_number() OVER (PARTITION BY target_table, outcome ORDER BY row_no),
          NULL) AS id
FROM vetted
LEFT JOIN last_ids USING (target_table)
