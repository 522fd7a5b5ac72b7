SELECT w.id_users, w.id_books, min(d.seq) AS seq, arg_min(d.requested_at, d.seq) AS requested_at
FROM users_wishlists w
JOIN stock_requests d ON d.id_books = w.id_books
WHERE d.op = 'donate' AND w.wish_count > 0 AND d.id_users IS DISTINCT FROM w.id_users
    AND (w.created_at IS NULL OR w.created_at <= d.requested_at)
GROUP BY w.id_users, w.id_books
