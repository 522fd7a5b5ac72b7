WITH items AS (
    SELECT w.id_users, w.wish_count,
           b.name_book || ' (' || a.author || '): ' || w.wish_count AS item
    FROM (SELECT DISTINCT * FROM users_wishlists) w
    JOIN books b ON b.id = w.id_books
    JOIN {{catalog/author_lists}} a ON a.id_books = b.id
)
SELECT u.last_name || ' ' || u.first_name AS user_name,
       u.id AS user_id,
       string_agg(item, ',' || chr(10) ORDER BY item) AS books_information,
       sum(wish_count)::BIGINT AS total_books
FROM users u
LEFT JOIN items ON items.id_users = u.id
GROUP BY u.id, u.last_name, u.first_name
