WITH added AS (SELECT id, id_books, received_from FROM {{ledger/stock_donate}} WHERE ok),
enlarged AS (SELECT * FROM books_on_stock UNION ALL BY NAME SELECT * FROM added)
SELECT *
FROM (WITH books_on_stock AS (SELECT * FROM enlarged) SELECT * FROM {{ledger/recounts}})
WHERE entity = 'book' AND id IN (SELECT id_books FROM added)
   OR entity = 'user' AND id IN (SELECT received_from FROM added)
