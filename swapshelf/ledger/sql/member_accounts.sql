WITH ids AS (
    SELECT DISTINCT unnest([received_from, reserved_by, received_by]) AS member FROM books_on_stock
),
counted AS (
    SELECT member,
           (SELECT count(*) FROM books_on_stock WHERE received_from = member) AS given,
           (SELECT count(*) FROM books_on_stock WHERE received_by = member) AS taken,
           (SELECT count(*) FROM books_on_stock
            WHERE reserved_by = member AND received_by IS DISTINCT FROM reserved_by) AS reserved
    FROM ids
    WHERE member IS NOT NULL
)
SELECT *, greatest(given - taken, 0) AS points FROM counted
