SELECT id, last_name || ' ' || first_name AS user_name
FROM users
WHERE id IN (SELECT received_from FROM books_on_stock)
