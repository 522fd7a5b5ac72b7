WITH RECURSIVE happenings (id, id_books, member, moment, is_taking) AS (
    SELECT id, id_books, received_from, registred_at, false FROM books_on_stock
    UNION ALL
    SELECT id, id_books, received_by, updated_at, true FROM books_on_stock
    WHERE updated_at >= registred_at
),
handovers AS (
    SELECT id, lag(id) OVER reading AS previous
    FROM happenings
    WHERE id_books IS NOT NULL AND member IS NOT NULL AND moment IS NOT NULL
    WINDOW reading AS (PARTITION BY member, id_books ORDER BY moment, is_taking, id)
    QUALIFY NOT is_taking AND lag(is_taking) OVER reading
),
walked (id, first_copy, leg) AS (
    SELECT id, id, 1::BIGINT FROM books_on_stock ANTI JOIN handovers USING (id)
    UNION ALL
    SELECT h.id, w.first_copy, w.leg + 1 FROM walked w JOIN handovers h ON h.previous = w.id
)
SELECT *, count(*) OVER (PARTITION BY first_copy) AS legs FROM walked
