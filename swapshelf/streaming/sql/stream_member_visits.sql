WITH paused AS (
    SELECT *,
           requested_at > INTERVAL 30 MINUTE + lag(requested_at)
               OVER (PARTITION BY id_users ORDER BY requested_at, seq) AS after_pause
    FROM (SELECT DISTINCT * FROM stock_requests WHERE id_users IS NOT NULL)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause)
               OVER (PARTITION BY id_users ORDER BY requested_at, seq) AS visit
    FROM paused
)
SELECT id_users,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at,
       count(*) AS requests,
       count(*) FILTER (op = 'donate') AS donations,
       count(*) FILTER (op = 'reserve') AS reservations,
       count(*) FILTER (op = 'issue') AS issues
FROM numbered
GROUP BY id_users, visit
