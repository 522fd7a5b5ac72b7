SELECT row_no, target_table, id FROM {{loading/vetted_tuples}} WHERE id IS NOT NULL
