WITH mentions (role, id) AS (
    SELECT 'title', id_books FROM books_on_stock
    UNION ALL SELECT 'donor', received_from FROM books_on_stock
    UNION ALL SELECT 'taker', received_by FROM books_on_stock
)
SELECT role, id, count(*) AS copies, (sum(count(*)) OVER (PARTITION BY role))::BIGINT AS role_total
FROM mentions
WHERE id IS NOT NULL
GROUP BY role, id
QUALIFY copies * 1000 >= role_total
