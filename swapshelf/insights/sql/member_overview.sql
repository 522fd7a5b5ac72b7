WITH wishes AS (SELECT DISTINCT id_users, id_books FROM users_wishlists WHERE wish_count > 0),
free AS (SELECT id_books FROM books_on_stock WHERE reserved_by IS NULL AND received_by IS NULL)
SELECT u.id AS user_id,
       coalesce(a.points, 0) AS points,
       coalesce(a.reserved, 0) AS open_reservations,
       greatest(a.points - a.reserved, 0) AS can_reserve,
       (SELECT count(*) FROM wishes WHERE id_users = u.id) AS wishes,
       (SELECT count(*) FROM wishes SEMI JOIN free USING (id_books) WHERE id_users = u.id)
           AS wishes_available,
       (SELECT count(DISTINCT id_books) FROM books_rating WHERE id_users = u.id) AS votes,
       (SELECT count(*) FROM users_comments WHERE id_users = u.id) AS comments
FROM users u
LEFT JOIN {{ledger/member_accounts}} a ON a.member = u.id
