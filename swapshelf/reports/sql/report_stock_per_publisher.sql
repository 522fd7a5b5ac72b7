WITH named AS (
    SELECT min(p.entry_name) AS name_publisher, count(s.id) AS total_books
    FROM lookups p
    LEFT JOIN books b ON b.id_publishers = p.id
    LEFT JOIN books_on_stock s ON s.id_books = b.id
    WHERE p.kind = 'publisher'
    GROUP BY strip_accents(replace(lower(p.entry_name), 'й', chr(1)))
)
SELECT * FROM named
UNION ALL
SELECT NULL, sum(total_books)::BIGINT FROM named HAVING count(*) > 0
