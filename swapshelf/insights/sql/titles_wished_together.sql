WITH wishes AS (
    SELECT *, count(*) OVER (PARTITION BY id_books) AS lists
    FROM (SELECT DISTINCT id_users, id_books FROM users_wishlists)
)
SELECT a.id_books AS id_a, b.id_books AS id_b,
       count(*) AS members,
       count(*) / a.lists AS confidence,
       count(*) * (SELECT count(DISTINCT id_users) FROM wishes) / (a.lists * b.lists) AS lift
FROM wishes a
JOIN wishes b ON a.id_users = b.id_users AND a.id_books < b.id_books
GROUP BY a.id_books, b.id_books, a.lists, b.lists
HAVING count(*) >= 3
