SELECT * FROM books_on_stock
