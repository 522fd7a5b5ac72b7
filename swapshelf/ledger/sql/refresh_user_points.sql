SELECT id, new_count AS books_count, old_count IS DISTINCT FROM new_count AS changed, updated_at
FROM {{ledger/recounts}}
WHERE entity = 'user'
