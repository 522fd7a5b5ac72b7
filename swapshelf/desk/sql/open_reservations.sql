SELECT id, reserved_by, received_by
FROM books_on_stock
WHERE reserved_by IS NOT NULL AND reserved_by IS DISTINCT FROM received_by
