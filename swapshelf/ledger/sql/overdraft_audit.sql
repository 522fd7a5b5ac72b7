WITH history AS (
    SELECT *, kind = 'take' AND balance + 1 <= 0 AS unpaid FROM {{ledger/member_balance_history}}
),
totals AS (
    SELECT user_id,
           count(*) FILTER (unpaid) AS overdrafts,
           min(entry_no) FILTER (unpaid) AS entry_no,
           min(balance) AS lowest_balance,
           arg_max(balance, entry_no) AS final_balance
    FROM history
    GROUP BY user_id
)
SELECT user_id, overdrafts, id_copy AS first_copy, moved_at AS first_at, lowest_balance,
       final_balance
FROM totals
JOIN history USING (user_id, entry_no)
