WITH bare AS (SELECT id, upper(regexp_replace(isbn, '[- ]', '', 'g')) AS code FROM books),
digits AS (
    SELECT *, [if(c = 'X', 10, try_cast(c AS INTEGER)) FOR c IN string_split(code, '')] AS d
    FROM bare
),
vetted AS (
    SELECT *,
           CASE
               WHEN coalesce(code, '') = '' THEN 'missing'
               WHEN NOT regexp_full_match(code, '[0-9]{13}|[0-9]{9}[0-9X]') THEN 'malformed'
               WHEN len(d) = 13
                   AND list_sum([d[i] * if(i % 2 = 1, 1, 3) FOR i IN range(1, 14)]) % 10 = 0
                   THEN 'valid'
               WHEN len(d) = 10 AND list_sum([d[i] * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
                   THEN 'valid'
               ELSE 'bad_check'
           END AS status,
           9 + 3 * 7 + 8 + list_sum([d[i] * if(i % 2 = 1, 3, 1) FOR i IN range(1, 10)]) AS stem_sum
    FROM digits
),
converted AS (
    SELECT id, status,
           CASE WHEN status <> 'valid' THEN NULL
                WHEN len(d) = 13 THEN code
                ELSE '978' || code[1:9] || ((10 - stem_sum % 10) % 10) END AS isbn13
    FROM vetted
)
SELECT *, nullif(count(isbn13) OVER (PARTITION BY isbn13), 0) AS titles
FROM converted
