SELECT q.seq,
       coalesce(a.points, 0) AS points,
       coalesce(a.reserved, 0) AS reserved,
       (SELECT count(*) FROM books_on_stock s
        WHERE s.id_books = q.id_books AND s.received_by IS NULL) AS on_hand,
       r.legacy / 100 AS rating
FROM (SELECT DISTINCT * FROM stock_requests) q
LEFT JOIN {{ledger/member_accounts}} a ON a.member = q.id_users
LEFT JOIN {{catalog/title_ratings}} r ON r.id_books = q.id_books
