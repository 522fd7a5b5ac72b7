SELECT id_books, wishers, count(*) AS copies, count(received_by) / count(*) AS turnover
FROM books_on_stock
JOIN (SELECT id_books, count(DISTINCT id_users) AS wishers FROM users_wishlists GROUP BY id_books)
    USING (id_books)
GROUP BY id_books, wishers
