SELECT id,
       if(given > 0, given, u.books_count) AS books_count,
       if(given = 0 OR given = u.books_count, updated_at, TIMESTAMP '2021-03-01') AS updated_at
FROM users u
JOIN {{ledger/user_points}} USING (id)
