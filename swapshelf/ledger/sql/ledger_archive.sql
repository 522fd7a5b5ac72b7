WITH old_copies AS (
    SELECT * FROM books_on_stock WHERE received_by IS NOT NULL AND updated_at < DATE '2020-01-01'
),
carried AS (
    WITH books_on_stock AS (SELECT * FROM old_copies) SELECT * FROM {{ledger/member_accounts}}
)
SELECT member AS user_id,
       coalesce(carried.given - carried.taken, 0) AS carried_balance,
       whole.given - whole.taken - carried_balance AS live_balance,
       coalesce(carried.reserved, 0) AS carried_reserved,
       whole.points
FROM {{ledger/member_accounts}} whole
LEFT JOIN carried USING (member)
