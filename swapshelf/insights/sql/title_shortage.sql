WITH demand AS (
    SELECT id_books AS id, count(*) AS wishers, sum(wish_count)::BIGINT AS wished
    FROM (SELECT DISTINCT * FROM users_wishlists WHERE wish_count > 0)
    GROUP BY id_books
)
SELECT b.id, b.name_book, wishers, wished,
       count(s.id) - count(s.reserved_by) AS free_copies,
       count(s.reserved_by) AS reserved_copies,
       wished - free_copies AS shortage
FROM books b
JOIN demand USING (id)
LEFT JOIN books_on_stock s ON s.id_books = b.id AND s.received_by IS NULL
GROUP BY b.id, b.name_book, wishers, wished
HAVING shortage > 0
ORDER BY shortage DESC, b.id
