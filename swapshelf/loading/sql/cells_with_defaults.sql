SELECT row_no, target_table, column_name, value AS cell
FROM {{loading/checked_cells}}
WHERE column_name <> 'user_password_hash'
