SELECT u.id, u.last_name || ' ' || u.first_name AS user_name, u.e_mail, count(*) AS comments
FROM users u
JOIN users_comments c ON c.id_users = u.id
GROUP BY ALL
