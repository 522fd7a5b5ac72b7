WITH stock AS (
    SELECT id_books, count(*) AS on_hand FROM books_on_stock WHERE received_by IS NULL GROUP BY ALL
)
SELECT id_books, on_hand, on_hand - least(count(DISTINCT id_users), on_hand) AS spare
FROM stock
LEFT JOIN users_wishlists USING (id_books)
GROUP BY id_books, on_hand
