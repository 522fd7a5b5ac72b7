SELECT id_books, round_even(100 * sum(wish_count) / count(wish_count), 0) / 100 AS copies_per_wish
FROM (SELECT DISTINCT * FROM users_wishlists)
GROUP BY id_books
