WITH calls AS (
    SELECT DISTINCT request_id,
           id_users IS NOT NULL AS of_member,
           if(id_users IS NOT NULL, id_users, id_books) AS old_id,
           if(id_users IS NOT NULL, new_id_users, new_id_books) AS new_id
    FROM catalog_requests
    WHERE op = 'rekey'
),
stored (of_member, id) AS (SELECT true, id FROM users UNION ALL SELECT false, id FROM books),
outcomes AS (
    SELECT *,
           CASE
               WHEN NOT EXISTS (FROM stored s WHERE s.of_member = c.of_member AND s.id = old_id)
                   THEN 'unknown'
               WHEN new_id IS NULL OR new_id < 0
                   OR EXISTS (FROM stored s WHERE s.of_member = c.of_member AND s.id = new_id)
                   OR EXISTS (FROM calls o
                              WHERE o.of_member = c.of_member AND o.request_id <> c.request_id
                                  AND (o.old_id = c.old_id OR o.new_id = c.new_id))
                   THEN 'conflict'
               ELSE 'ok'
           END AS outcome
    FROM calls c
),
vetted AS (
    SELECT request_id, outcome,
           if(outcome = 'ok' AND of_member, old_id, NULL) AS member,
           if(outcome = 'ok' AND NOT of_member, old_id, NULL) AS title
    FROM outcomes
),
mentions (place, member, title) AS (
    SELECT 'ledger', received_from, id_books FROM books_on_stock
    UNION ALL SELECT 'ledger', unnest([reserved_by, received_by]), NULL FROM books_on_stock
    UNION ALL SELECT 'wish', id_users, id_books FROM users_wishlists
    UNION ALL SELECT 'vote', id_users, id_books FROM books_rating
    UNION ALL SELECT 'comment', id_users, id_books FROM users_comments
    UNION ALL SELECT 'link', NULL, id_books FROM books_links
),
rewrites AS (
    SELECT request_id, place FROM vetted JOIN mentions USING (member)
    UNION ALL SELECT request_id, place FROM vetted JOIN mentions USING (title)
)
SELECT request_id, outcome,
       count(*) FILTER (place = 'ledger') AS ledger_refs,
       count(*) FILTER (place = 'wish') AS wish_refs,
       count(*) FILTER (place = 'vote') AS vote_refs,
       count(*) FILTER (place = 'comment') AS comment_refs,
       count(*) FILTER (place = 'link') AS link_refs
FROM vetted
LEFT JOIN rewrites USING (request_id)
GROUP BY ALL
