SELECT q.op, q.id_users, s.*
FROM stock_requests q
JOIN books_on_stock s ON s.id = q.id_copy
WHERE q.id_users IN (SELECT id FROM users)
QUALIFY row_number() OVER (PARTITION BY q.op, s.id ORDER BY q.seq) = 1
