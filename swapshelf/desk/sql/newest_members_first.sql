SELECT id, last_name || ' ' || first_name AS user_name
FROM users
ORDER BY registred_at DESC NULLS LAST, id
