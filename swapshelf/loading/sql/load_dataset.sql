SELECT target_table, outcome, count(*) AS tuples, min(row_no) AS first_row_no
FROM {{loading/vetted_tuples}}
GROUP BY ALL
