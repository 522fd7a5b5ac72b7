WITH pair_keys (rule, id_a, id_b) AS (
    SELECT 'users_wishlists', id_users, id_books FROM users_wishlists
    UNION ALL SELECT 'books_rating', id_users, id_books FROM books_rating
    UNION ALL SELECT 'books_authors', id_books, id_authors FROM books_links
    UNION ALL SELECT 'books_categories', id_books, id_categories FROM books_links
    UNION ALL SELECT 'books_languages', id_books, id_languages FROM books_links
)
SELECT rule, id_a, id_b, count(*) AS occurrences
FROM pair_keys
WHERE id_b IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'e_mail', min(id), max(id), count(*)
FROM users
GROUP BY strip_accents(replace(lower(e_mail), 'й', chr(1)))
HAVING count(e_mail) > 1
