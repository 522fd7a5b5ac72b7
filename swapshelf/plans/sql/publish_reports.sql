SELECT 'view_users' AS output_name, 7 AS column_count, count(*) AS row_count
FROM {{catalog/view_users}}
UNION ALL SELECT 'view_books', 10, count(*) FROM {{catalog/view_books}}
UNION ALL SELECT 'view_wishlists', 4, count(*) FROM {{catalog/view_wishlists}}
UNION ALL SELECT 'report_titles_per_publisher', 2, count(*)
FROM {{reports/report_titles_per_publisher}}
UNION ALL SELECT 'report_stock_per_publisher', 2, count(*)
FROM {{reports/report_stock_per_publisher}}
UNION ALL SELECT 'report_users_without_wishes', 2, count(*)
FROM {{reports/report_users_without_wishes}}
UNION ALL SELECT 'report_empty_categories', 2, count(*) FROM {{reports/report_empty_categories}}
UNION ALL SELECT 'report_duplicate_titles', 3, count(*) FROM {{reports/report_duplicate_titles}}
UNION ALL SELECT 'report_top_wished_categories', 3, count(*)
FROM {{reports/report_top_wished_categories}}
UNION ALL SELECT 'report_young_reader_demand', 4, count(*)
FROM {{reports/report_young_reader_demand}}
UNION ALL SELECT 'report_most_commented_category', 3, count(*)
FROM {{reports/report_most_commented_category}}
UNION ALL SELECT 'report_top_rated_author', 3, count(*) FROM {{reports/report_top_rated_author}}
