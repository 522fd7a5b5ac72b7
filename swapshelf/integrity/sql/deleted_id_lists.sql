-- One row, with the list of ids to delete from each table.
WITH calls AS (SELECT * FROM catalog_requests WHERE op = 'delete')
SELECT array(SELECT id FROM users WHERE id IN (SELECT id_users FROM calls)) AS members,
       array(SELECT id FROM books WHERE id IN (SELECT id_books FROM calls)) AS titles,
       array(SELECT id FROM authors WHERE id IN (SELECT id_authors FROM calls)) AS writers,
       array(SELECT id FROM lookups
             WHERE kind = 'publisher' AND id IN (SELECT id_publishers FROM calls)) AS publishers,
       array(SELECT id FROM lookups
             WHERE kind = 'category' AND id IN (SELECT id_categories FROM calls)) AS categories,
       array(SELECT id FROM lookups
             WHERE kind = 'language' AND id IN (SELECT id_languages FROM calls)) AS languages
