SELECT entity, id, old_count AS cached, new_count AS actual, old_count - new_count AS drift
FROM {{ledger/recounts}}
WHERE old_count IS DISTINCT FROM new_count
