SELECT last_name || ' ' || first_name AS user_name, id AS user_id
FROM users
WHERE id NOT IN (SELECT id_users FROM users_wishlists)
