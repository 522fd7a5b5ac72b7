SELECT DISTINCT id_users, id_books, rating FROM books_rating WHERE rating IN ('Good', 'Perfect')
