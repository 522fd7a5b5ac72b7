SELECT id, name_book FROM books b WHERE NOT EXISTS (FROM books_on_stock WHERE id_books = b.id)
