SELECT r.seq, r.id_copy, r.id_users,
       CASE WHEN i.seq IS NOT NULL THEN 'picked_up'
            WHEN r.requested_at + INTERVAL 7 DAY < TIMESTAMP '2021-03-01' THEN 'overdue'
            ELSE 'waiting' END AS status,
       i.seq AS issue_seq,
       date_sub('second', r.requested_at, i.requested_at) AS wait_seconds
FROM stock_requests r
LEFT JOIN stock_requests i
    ON i.op = 'issue' AND i.id_copy = r.id_copy AND i.id_users = r.id_users
    AND i.requested_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 7 DAY
WHERE r.op = 'reserve' AND r.id_copy IS NOT NULL AND r.id_users IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY i.requested_at, i.seq) = 1
