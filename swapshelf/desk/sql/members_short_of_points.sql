SELECT user_id, books_count, total_books
FROM users
JOIN {{catalog/view_wishlists}} ON user_id = id
WHERE total_books > books_count
