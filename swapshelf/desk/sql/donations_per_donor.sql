SELECT received_from, count(*) AS copies, count(id_books) AS catalogued, count(received_by) AS taken
FROM books_on_stock
GROUP BY received_from
