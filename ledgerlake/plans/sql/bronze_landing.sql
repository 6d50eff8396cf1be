SELECT 'branches' AS table_name, COUNT(*)::BIGINT AS rows_written FROM branches UNION ALL
SELECT 'employees', COUNT(*) FROM employees UNION ALL SELECT 'user_access', COUNT(*) FROM user_access UNION ALL
SELECT 'customers', COUNT(*) FROM customers UNION ALL SELECT 'accounts', COUNT(*) FROM accounts UNION ALL
SELECT 'account_owners', COUNT(*) FROM account_owners UNION ALL SELECT 'loans', COUNT(*) FROM loans UNION ALL
SELECT 'account_txns', COUNT(*) FROM account_txns UNION ALL SELECT 'txn_feed', COUNT(*) FROM txn_feed UNION ALL
SELECT 'customer_updates', COUNT(*) FROM customer_updates UNION ALL SELECT 'account_requests', COUNT(*) FROM account_requests
