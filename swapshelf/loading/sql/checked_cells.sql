-- One row for each well-shaped tuple and column of its target.
WITH declared AS {{loading/declared_columns}},
layouts AS (
    SELECT target_table, list(column_name ORDER BY place) AS accepted FROM declared GROUP BY ALL
),
shaped AS (
    SELECT row_no, target_table, cells, coalesce(col_names, accepted) AS names
    FROM (SELECT DISTINCT * FROM load_rows)
    JOIN layouts USING (target_table)
    WHERE len(cells) = len(names) AND list_unique(names) = len(names)
        AND list_has_all(accepted, names)
),
texts AS (
    SELECT row_no, declared.*,
           if(list_contains(names, column_name), cells[list_position(names, column_name)],
              'DEFAULT') AS cell,
           if(cell = 'DEFAULT', default_text, cell) AS value
    FROM shaped
    JOIN declared USING (target_table)
)
SELECT *,
       try_cast(value AS BIGINT) AS number,
       value IS NOT NULL AND NOT CASE
           WHEN format IN ('id', 'count', 'year')
               THEN regexp_full_match(value, '-?[0-9]+') AND number IS NOT NULL
           WHEN format IN ('date', 'stamp')
               THEN value NOT LIKE '0000%' AND try_cast(value AS TIMESTAMP) IS NOT NULL
                   AND regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                   AND (format = 'stamp' OR length(value) = 10)
           ELSE true
       END AS mistyped
FROM texts
