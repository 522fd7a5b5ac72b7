WITH filled AS (
    SELECT table_name AS object_name, 'table' AS kind, row_count AS amount
    FROM {{plans/dataset_install}}
    UNION ALL SELECT 'vw_users_information', 'view', count(*) FROM {{catalog/view_users}}
    UNION ALL SELECT 'vw_books_information', 'view', count(*) FROM {{catalog/view_books}}
    UNION ALL SELECT 'vw_wishlists_information', 'view', count(*) FROM {{catalog/view_wishlists}}
    UNION ALL SELECT 'f_user_points_calculate', 'function', sum(points) FROM {{ledger/user_points}}
    UNION ALL SELECT 'f_user_reserved_count', 'function', sum(reserved)
    FROM {{ledger/user_reserved}}
    UNION ALL SELECT 'f_book_count_calculate', 'function', sum(on_hand) FROM {{ledger/book_on_hand}}
    UNION ALL SELECT 'f_book_rating', 'function', sum(round(100 * rating)::BIGINT)
    FROM {{catalog/book_rating}})
SELECT 'live' AS dataset, object_name, kind, coalesce(amount, 0)::BIGINT AS amount FROM filled
UNION ALL SELECT 'blank', object_name, kind, 0 FROM filled
