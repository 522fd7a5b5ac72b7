SELECT min(u.last_name) AS last_name, count(*) AS members
FROM users u
WHERE u.last_name IS NOT NULL
GROUP BY strip_accents(replace(lower(u.last_name), 'й', chr(1)))
