SELECT id AS title_id, name_book AS title,
       CASE WHEN publish_year <> 0 THEN publish_year END AS published,
       NULL::VARCHAR AS shelf_mark
FROM books
