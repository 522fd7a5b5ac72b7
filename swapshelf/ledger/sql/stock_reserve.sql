WITH checked AS (
    SELECT c.*,
           CASE
               WHEN reserved_by IS DISTINCT FROM id_users
                   AND coalesce(own.points, 0) <= coalesce(own.reserved, 0)
                       + count(*) FILTER (reserved_by IS DISTINCT FROM id_users
                                          AND received_by IS DISTINCT FROM id_users) OVER earlier
                   THEN 'reserve'
               WHEN taker.points = 0 THEN 'receive'
           END AS failure
    FROM {{ledger/first_claims}} c
    LEFT JOIN {{ledger/member_accounts}} own ON own.member = c.id_users
    LEFT JOIN {{ledger/member_accounts}} taker ON taker.member = c.received_by
    WHERE op = 'reserve'
    WINDOW earlier AS (
        PARTITION BY id_users ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
vetted AS (
    SELECT *, coalesce(arg_min(failure, id) OVER (PARTITION BY id_users), 'ok') AS outcome
    FROM checked
)
SELECT id, id_users, outcome,
       if(outcome = 'ok', id_users, vetted.reserved_by) AS reserved_by,
       if(outcome <> 'ok' OR vetted.reserved_by = id_users, updated_at, TIMESTAMP '2021-03-01')
           AS updated_at
FROM vetted
