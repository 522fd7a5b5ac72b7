WITH tuples AS (SELECT * FROM {{loading/vetted_tuples}} WHERE outcome = 'loaded'),
copies AS (
    SELECT received_from, received_by, registred_at FROM books_on_stock
    UNION ALL
    SELECT loaded['received_from']::BIGINT, loaded['received_by']::BIGINT,
           loaded['registred_at']::TIMESTAMP
    FROM tuples WHERE target_table = 'books_on_stock'
),
wishes AS (
    SELECT id_users, id_books, wish_count FROM users_wishlists
    UNION
    SELECT loaded['id_users']::BIGINT, loaded['id_books']::BIGINT, loaded['wish_count']::INTEGER
    FROM tuples WHERE target_table = 'users_wishlists'
),
all_comments AS (SELECT * FROM {{loading/load_comments}}),
wishlists AS (
    WITH users_wishlists AS (SELECT * FROM wishes) SELECT * FROM {{catalog/view_wishlists}}
),
sheets AS (
    WITH users_comments AS (SELECT * FROM all_comments)
    SELECT user_id, count(*) AS sheet_rows FROM {{catalog/user_comments}} GROUP BY user_id
),
donors AS (
    SELECT received_from AS user_id, count(*) AS given, max(registred_at) AS last_given
    FROM copies GROUP BY received_from
),
takers AS (SELECT received_by AS user_id, count(*) AS taken FROM copies GROUP BY received_by)
SELECT user_id,
       year(age(TIMESTAMP '2022-03-01', date_of_birth::TIMESTAMP))::INTEGER AS age,
       greatest(coalesce(given, 0) - coalesce(taken, 0), 0) AS points,
       total_books, sheet_rows, last_given
FROM (SELECT id AS user_id, date_of_birth FROM users)
JOIN wishlists USING (user_id)
JOIN sheets USING (user_id)
LEFT JOIN donors USING (user_id)
LEFT JOIN takers USING (user_id)
