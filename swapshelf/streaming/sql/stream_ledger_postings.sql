WITH requests AS (SELECT DISTINCT seq, op, id_copy, id_books, id_users FROM stock_requests),
earlier AS (
    SELECT seq, op, id_users, s.id_books, s.reserved_by, s.received_by,
           max(if(op = 'reserve', {'seq': seq, 'member': id_users}, NULL)) OVER past AS reservation,
           max(if(op = 'issue', {'seq': seq, 'member': id_users}, NULL)) OVER past AS issue
    FROM requests
    JOIN books_on_stock s ON s.id = id_copy
    WHERE op IN ('reserve', 'issue')
    WINDOW past AS (
        PARTITION BY id_copy ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
changes AS (
    SELECT seq, id_books,
           if(reservation IS NULL, reserved_by, reservation.member) AS old_reserver,
           if(issue IS NULL, received_by, issue.member) AS old_taker,
           if(op = 'reserve', id_users, old_reserver) AS new_reserver,
           if(op = 'issue', id_users, old_taker) AS new_taker
    FROM earlier
),
-- The stored rows have no seq, and come first.
versions (seq, sign, title, donor, reserver, taker) AS (
    SELECT NULL::BIGINT, 1, id_books, received_from, reserved_by, received_by FROM books_on_stock
    UNION ALL SELECT seq, 1, id_books, id_users, NULL, NULL FROM requests WHERE op = 'donate'
    UNION ALL SELECT seq, -1, id_books, NULL, old_reserver, old_taker FROM changes
    UNION ALL SELECT seq, 1, id_books, NULL, new_reserver, new_taker FROM changes
),
entries (seq, account, id, amount) AS (
    SELECT seq, 'points', donor, sign FROM versions
    UNION ALL SELECT seq, 'points', taker, -sign FROM versions
    UNION ALL SELECT seq, 'reserved', reserver, sign FROM versions
        WHERE reserver IS DISTINCT FROM taker
    UNION ALL SELECT seq, 'on_hand', title, sign FROM versions WHERE taker IS NULL
),
running AS (
    SELECT seq, account, id, sum(amount)::BIGINT AS delta,
           sum(sum(amount)) OVER (PARTITION BY account, id ORDER BY seq NULLS FIRST)::BIGINT AS total
    FROM entries
    WHERE id IS NOT NULL
    GROUP BY seq, account, id
)
SELECT *, greatest(total, 0) AS counter FROM running WHERE seq IS NOT NULL AND delta <> 0
