WITH gone AS {{integrity/deleted_id_lists}},
fates (table_name, deleted, blanked) AS (
    SELECT 'lookups', id IN publishers OR id IN categories OR id IN languages, false
    FROM lookups, gone
    UNION ALL SELECT 'authors', id IN writers, false FROM authors, gone
    UNION ALL SELECT 'users', id IN members, false FROM users, gone
    UNION ALL SELECT 'books', id IN titles, id_publishers IN publishers FROM books, gone
    UNION ALL
    SELECT 'books_links',
           id_books IN titles OR id_authors IN writers
               OR id_categories IN categories OR id_languages IN languages,
           false
    FROM books_links, gone
    UNION ALL
    SELECT 'books_on_stock', received_by IN members,
           id_books IN titles OR received_from IN members OR reserved_by IN members
    FROM books_on_stock, gone
    UNION ALL
    SELECT 'users_wishlists', id_users IN members OR id_books IN titles, false
    FROM users_wishlists, gone
    UNION ALL
    SELECT 'books_rating', id_users IN members OR id_books IN titles, false FROM books_rating, gone
    UNION ALL
    SELECT 'users_comments', id_books IN titles, id_users IN members FROM users_comments, gone
)
SELECT stored.table_name,
       count(fates.table_name) AS rows_before,
       count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (deleted IS NOT TRUE AND blanked) AS rows_blanked,
       rows_before - rows_deleted AS rows_after
FROM unnest(['lookups', 'authors', 'users', 'books', 'books_links', 'books_on_stock',
             'users_wishlists', 'books_rating', 'users_comments']) AS stored (table_name)
LEFT JOIN fates ON fates.table_name = stored.table_name
GROUP BY stored.table_name
