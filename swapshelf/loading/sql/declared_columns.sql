-- The columns that a tuple may state, in order: format, length, required, default and parent.
WITH stamp AS (SELECT '2021-03-01 00:00:00' AS clock)
SELECT target_table, place, column_name, format, max_length, required, parent,
       if(format = 'stamp', clock, default_text) AS default_text
FROM stamp, (VALUES
    ('authors', 1, 'last_name', 'string', 100, true, '', NULL),
    ('authors', 2, 'first_name', 'string', 100, true, '', NULL),
    ('authors', 3, 'author_information', 'json', NULL, false, NULL, NULL),
    ('users', 1, 'last_name', 'string', 100, true, 'Неизвестно', NULL),
    ('users', 2, 'first_name', 'string', 100, true, 'Неизвестно', NULL),
    ('users', 3, 'male', 'string', 1, false, NULL, NULL),
    ('users', 4, 'date_of_birth', 'date', NULL, false, NULL, NULL),
    ('users', 5, 'books_count', 'count', NULL, true, '0', NULL),
    ('users', 6, 'e_mail', 'string', 100, true, NULL, NULL),
    ('users', 7, 'user_password_hash', 'string', 100, true, NULL, NULL),
    ('users', 8, 'registred_at', 'stamp', NULL, false, NULL, NULL),
    ('users', 9, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('books', 1, 'name_book', 'string', 255, true, 'Без названия', NULL),
    ('books', 2, 'isbn', 'string', 20, false, NULL, NULL),
    ('books', 3, 'anotation', 'text', NULL, false, NULL, NULL),
    ('books', 4, 'publish_year', 'year', NULL, true, '0', NULL),
    ('books', 5, 'book_count', 'count', NULL, true, '0', NULL),
    ('books', 6, 'id_publishers', 'id', NULL, false, NULL, 'publisher'),
    ('books', 7, 'created_at', 'stamp', NULL, false, NULL, NULL),
    ('books', 8, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('books_on_stock', 1, 'id_books', 'id', NULL, false, NULL, 'title'),
    ('books_on_stock', 2, 'received_from', 'id', NULL, false, NULL, 'member'),
    ('books_on_stock', 3, 'registred_at', 'stamp', NULL, false, NULL, NULL),
    ('books_on_stock', 4, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('books_on_stock', 5, 'reserved_by', 'id', NULL, false, NULL, 'member'),
    ('books_on_stock', 6, 'received_by', 'id', NULL, false, NULL, 'member'),
    ('users_wishlists', 1, 'id_users', 'id', NULL, true, NULL, 'member'),
    ('users_wishlists', 2, 'id_books', 'id', NULL, true, NULL, 'title'),
    ('users_wishlists', 3, 'wish_count', 'count', NULL, false, '1', NULL),
    ('users_wishlists', 4, 'created_at', 'stamp', NULL, false, NULL, NULL),
    ('users_wishlists', 5, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('books_rating', 1, 'id_users', 'id', NULL, true, NULL, 'member'),
    ('books_rating', 2, 'id_books', 'id', NULL, true, NULL, 'title'),
    ('books_rating', 3, 'created_at', 'stamp', NULL, false, NULL, NULL),
    ('books_rating', 4, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('books_rating', 5, 'rating', 'label', NULL, false, 'Normal', NULL),
    ('users_comments', 1, 'user_comment', 'text', NULL, false, NULL, NULL),
    ('users_comments', 2, 'created_at', 'stamp', NULL, false, NULL, NULL),
    ('users_comments', 3, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('users_comments', 4, 'id_users', 'id', NULL, false, NULL, 'member'),
    ('users_comments', 5, 'id_books', 'id', NULL, false, NULL, 'title'),
    ('books_photos', 1, 'photo', 'string', 255, false, NULL, NULL),
    ('books_photos', 2, 'id_books', 'id', NULL, false, NULL, 'title'),
    ('books_photos', 3, 'created_at', 'stamp', NULL, false, NULL, NULL),
    ('books_photos', 4, 'updated_at', 'stamp', NULL, false, NULL, NULL),
    ('books_authors', 1, 'id_books', 'id', NULL, true, NULL, 'title'),
    ('books_authors', 2, 'id_authors', 'id', NULL, true, NULL, 'author'),
    ('books_categories', 1, 'id_books', 'id', NULL, true, NULL, 'title'),
    ('books_categories', 2, 'id_categories', 'id', NULL, true, NULL, 'category'),
    ('books_languages', 1, 'id_books', 'id', NULL, true, NULL, 'title'),
    ('books_languages', 2, 'id_languages', 'id', NULL, true, NULL, 'language')
) AS declared (target_table, place, column_name, format, max_length, required, default_text, parent)
