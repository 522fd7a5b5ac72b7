SELECT id AS user_id,
       last_name || ' ' || first_name AS user_name,
       CASE WHEN lower(male) = 'м' THEN 'мужской' ELSE 'женский' END AS gender,
       date_of_birth,
       year(age(TIMESTAMP '2021-03-01', date_of_birth::TIMESTAMP))::INTEGER AS age,
       e_mail,
       books_count
FROM users
ORDER BY id
