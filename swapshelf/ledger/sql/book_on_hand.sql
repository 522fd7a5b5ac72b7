SELECT b.id,
       count(s.id) AS copies,
       count(s.received_by) AS issued,
       count(s.id) - count(s.received_by) AS on_hand
FROM books b
LEFT JOIN books_on_stock s ON s.id_books = b.id
GROUP BY b.id
