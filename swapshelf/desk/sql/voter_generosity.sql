SELECT id_users, avg(corrected_score) AS mean_score FROM {{desk/scored_votes}} GROUP BY id_users
