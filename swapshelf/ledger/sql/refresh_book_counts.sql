SELECT id, new_count AS book_count, old_count IS DISTINCT FROM new_count AS changed, updated_at
FROM {{ledger/recounts}}
WHERE entity = 'book'
