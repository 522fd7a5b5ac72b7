SELECT age, count(*) AS members FROM {{catalog/view_users}} GROUP BY age
