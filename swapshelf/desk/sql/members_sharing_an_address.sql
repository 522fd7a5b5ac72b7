SELECT id, e_mail
FROM users
QUALIFY count(e_mail) OVER (PARTITION BY strip_accents(replace(lower(e_mail), 'й', chr(1)))) > 1
