SELECT date_trunc('hour', requested_at) AS hour_start, op,
       count(DISTINCT seq) AS requests,
       count(DISTINCT statement_id) AS statements,
       count(DISTINCT id_users) AS members
FROM stock_requests
GROUP BY ALL
