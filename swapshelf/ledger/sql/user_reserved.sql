SELECT u.id, count(s.id) AS reserved, count(s.received_by) AS taken_by_others
FROM users u
LEFT JOIN books_on_stock s ON s.reserved_by = u.id AND s.received_by IS DISTINCT FROM s.reserved_by
GROUP BY u.id
