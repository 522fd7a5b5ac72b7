SELECT id_books,
       count(*) AS votes,
       round_even(100 * sum(legacy_score) / count(*), 0) AS legacy,
       round_even(100 * sum(corrected_score) / count(corrected_score), 0) AS corrected
FROM {{desk/scored_votes}}
GROUP BY id_books
