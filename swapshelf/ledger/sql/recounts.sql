WITH counted (entity, id, old_count, new_count, stored_at) AS (
    SELECT 'book', id, book_count::BIGINT, on_hand, updated_at
    FROM books JOIN {{ledger/book_on_hand}} USING (id)
    UNION ALL
    SELECT 'user', id, books_count, points, updated_at
    FROM users JOIN {{ledger/user_points}} USING (id)
)
SELECT entity, id, old_count, new_count,
       if(old_count = new_count, stored_at, TIMESTAMP '2021-03-01') AS updated_at
FROM counted
