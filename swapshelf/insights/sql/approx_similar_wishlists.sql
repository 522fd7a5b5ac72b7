WITH wishes AS (
    SELECT *, count(*) OVER (PARTITION BY id_users) AS titles
    FROM (SELECT DISTINCT id_users, id_books FROM users_wishlists)
    QUALIFY titles >= 5
)
SELECT a.id_users AS user_a, b.id_users AS user_b,
       count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS similarity
FROM wishes a
JOIN wishes b ON a.id_books = b.id_books AND a.id_users < b.id_users
GROUP BY a.id_users, b.id_users, a.titles, b.titles
HAVING 5 * count(*) >= 3 * (a.titles + b.titles - count(*))
