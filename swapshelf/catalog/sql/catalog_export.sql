SELECT b.id,
       row_number() OVER (ORDER BY lower(b.name_book) NULLS LAST, b.id) AS line_no,
       b.name_book, b.isbn, b.anotation, b.publish_year, s.on_hand
FROM books b
JOIN {{ledger/book_on_hand}} s ON s.id = b.id
WHERE s.on_hand > 0
