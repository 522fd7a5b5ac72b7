SELECT publish_year, false AS is_total, count(*) AS titles FROM books GROUP BY publish_year
UNION ALL
SELECT NULL, true, count(*) FROM books HAVING count(*) > 0
