SELECT id, if(copies > 0, copies, book_count) AS book_count, updated_at
FROM books
JOIN {{ledger/book_on_hand}} USING (id)
