SELECT id_users, sum(wish_count)::BIGINT AS wanted
FROM (SELECT DISTINCT * FROM users_wishlists)
GROUP BY id_users
