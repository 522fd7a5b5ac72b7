SELECT * FROM users_comments
UNION ALL
SELECT id, loaded['user_comment'], loaded['created_at']::TIMESTAMP, loaded['updated_at']::TIMESTAMP,
       loaded['id_users']::BIGINT, loaded['id_books']::BIGINT
FROM {{loading/vetted_tuples}}
WHERE target_table = 'users_comments' AND outcome = 'loaded'
