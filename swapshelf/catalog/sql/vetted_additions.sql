WITH vetted AS (
    SELECT DISTINCT c.*,
           CASE
               WHEN NOT EXISTS (FROM lookups WHERE id = c.id_categories AND kind = 'category')
                   THEN 'category'
               WHEN NOT EXISTS (FROM lookups WHERE id = c.id_languages AND kind = 'language')
                   THEN 'language'
               WHEN NOT EXISTS (FROM authors WHERE id = c.id_authors) THEN 'author'
               WHEN name_book IS NULL OR length(name_book) > 255 OR length(isbn) > 20
                   OR strlen(anotation) > 65535 OR publish_year IS NULL
                   OR NOT (publish_year = 0 OR publish_year BETWEEN 1901 AND 2155)
                   OR id_publishers IS NOT NULL
                   AND NOT EXISTS (FROM lookups WHERE id = c.id_publishers AND kind = 'publisher')
                   THEN 'title'
           END AS reason
    FROM catalog_requests c
    WHERE op = 'add_book'
)
SELECT *,
       CASE WHEN reason IS NULL
            THEN (SELECT coalesce(max(id), 0) FROM books)
                 + row_number() OVER (PARTITION BY reason ORDER BY request_id)
       END AS book_id
FROM vetted
