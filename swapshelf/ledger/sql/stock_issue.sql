WITH checked AS (
    SELECT c.*,
           coalesce(a.given - a.taken, 0)
               <= count(*) FILTER (received_by IS DISTINCT FROM id_users) OVER earlier AS fails
    FROM {{ledger/first_claims}} c
    LEFT JOIN {{ledger/member_accounts}} a ON a.member = c.id_users
    WHERE op = 'issue'
    WINDOW earlier AS (
        PARTITION BY id_users ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
vetted AS (SELECT *, bool_or(fails) OVER (PARTITION BY id_users) AS failed FROM checked)
SELECT id, id_users,
       if(failed, 'receive', 'ok') AS outcome,
       if(failed, vetted.received_by, id_users) AS received_by,
       if(failed OR vetted.received_by = id_users, updated_at, TIMESTAMP '2021-03-01') AS updated_at
FROM vetted
