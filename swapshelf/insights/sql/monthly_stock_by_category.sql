WITH copies AS (
    SELECT id_books,
           date_trunc('month', registred_at) AS came,
           CASE WHEN received_by IS NOT NULL
                THEN date_trunc('month', greatest(registred_at, updated_at)) END AS went
    FROM books_on_stock
    WHERE registred_at IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(came), greatest(max(came), max(went)), INTERVAL 1 MONTH))
               AS month
    FROM copies
),
shelved AS (SELECT * FROM copies JOIN {{catalog/title_categories}} USING (id_books))
SELECT e.id AS id_categories,
       month::DATE AS month_start,
       count(*) FILTER (came = month) AS handed_in,
       count(*) FILTER (went = month) AS issued,
       count(*) FILTER (came <= month AND (went IS NULL OR went > month)) AS on_hand
FROM months, lookups e
LEFT JOIN shelved ON shelved.id_categories = e.id
WHERE e.kind = 'category'
GROUP BY e.id, month
