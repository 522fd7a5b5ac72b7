SELECT request_id, reason IS NULL AS ok, book_id, reason
FROM {{catalog/vetted_additions}}
