SELECT 'authors' AS table_name, id AS row_id, author_information AS raw_text
FROM authors WHERE NOT json_valid(author_information)
UNION ALL
SELECT 'lookups', id, information FROM lookups WHERE NOT json_valid(information)
