SELECT id, id_books, reserved_by
FROM books_on_stock
WHERE reserved_by IS NOT NULL AND received_by IS NULL
