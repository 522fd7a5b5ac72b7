SELECT id, coalesce(given, 0) AS given, coalesce(taken, 0) AS taken, coalesce(points, 0) AS points
FROM users
LEFT JOIN {{ledger/member_accounts}} ON member = id
