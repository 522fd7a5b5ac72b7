SELECT received_from, count(*) AS copies
FROM books_on_stock
WHERE received_from IS NOT NULL
GROUP BY received_from
ORDER BY copies DESC, received_from
LIMIT 20
