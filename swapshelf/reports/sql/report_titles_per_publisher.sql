-- The marker keeps й apart from и, which stripping accents would merge.
SELECT min(p.entry_name) AS name_publisher, count(b.id) AS total_books
FROM lookups p
LEFT JOIN books b ON b.id_publishers = p.id
WHERE p.kind = 'publisher'
GROUP BY strip_accents(replace(lower(p.entry_name), 'й', chr(1)))
ORDER BY total_books DESC, name_publisher
