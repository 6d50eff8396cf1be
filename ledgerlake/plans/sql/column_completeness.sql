SELECT 'branches' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM branches) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM branches)
UNION ALL
SELECT 'employees' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM employees) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM employees)
UNION ALL
SELECT 'user_access' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM user_access) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM user_access)
UNION ALL
SELECT 'customers' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM customers) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM customers)
UNION ALL
SELECT 'accounts' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM accounts)
UNION ALL
SELECT 'account_owners' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM account_owners) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM account_owners)
UNION ALL
SELECT 'loans' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM loans) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM loans)
UNION ALL
SELECT 'account_txns' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM account_txns) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM account_txns)
UNION ALL
SELECT 'txn_feed' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM txn_feed) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM txn_feed)
UNION ALL
SELECT 'customer_updates' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM customer_updates) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM customer_updates)
UNION ALL
SELECT 'account_requests' AS table_name, column_name, CASE WHEN n = 0 THEN 0 ELSE ROUND(100.0 * c / n, 2) END AS pct_non_null FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM account_requests) ON COLUMNS(*) INTO NAME column_name VALUE c), (SELECT COUNT(*) n FROM account_requests)
