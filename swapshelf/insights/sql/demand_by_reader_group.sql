WITH readers AS (
    SELECT id AS id_users,
           CASE lower(male) WHEN 'м' THEN 'male' WHEN 'ж' THEN 'female' ELSE 'unknown' END AS sex,
           CASE WHEN date_of_birth <= DATE '1961-03-01' THEN '60_up'
                WHEN date_of_birth <= DATE '1981-03-01' THEN '40_59'
                WHEN date_of_birth <= DATE '2003-03-01' THEN '18_39'
                WHEN date_of_birth <= DATE '2021-03-01' THEN 'under_18'
                ELSE 'unknown' END AS ages
    FROM users
)
SELECT id_categories,
       coalesce(sex, 'all') AS gender,
       coalesce(ages, 'all') AS age_group,
       count(DISTINCT id_users) AS readers,
       sum(wish_count)::BIGINT AS wished
FROM (SELECT DISTINCT * FROM users_wishlists WHERE wish_count > 0)
JOIN readers USING (id_users)
JOIN {{catalog/title_categories}} USING (id_books)
GROUP BY id_categories, CUBE (sex, ages)
