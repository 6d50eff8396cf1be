WITH r AS (
  SELECT 'accounts' c, 'customer_id' cc, 'customers' p, COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) o, COUNT(*) FILTER (WHERE customer_id IS NULL) n FROM accounts UNION ALL
  SELECT 'accounts', 'branch_id', 'branches', COUNT(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)), COUNT(*) FILTER (WHERE branch_id IS NULL) FROM accounts UNION ALL
  SELECT 'account_owners', 'account_id', 'accounts', COUNT(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)), COUNT(*) FILTER (WHERE account_id IS NULL) FROM account_owners UNION ALL
  SELECT 'account_owners', 'customer_id', 'customers', COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)), COUNT(*) FILTER (WHERE customer_id IS NULL) FROM account_owners UNION ALL
  SELECT 'loans', 'customer_id', 'customers', COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)), COUNT(*) FILTER (WHERE customer_id IS NULL) FROM loans UNION ALL
  SELECT 'loans', 'branch_id', 'branches', COUNT(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)), COUNT(*) FILTER (WHERE branch_id IS NULL) FROM loans UNION ALL
  SELECT 'employees', 'branch_id', 'branches', COUNT(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)), COUNT(*) FILTER (WHERE branch_id IS NULL) FROM employees UNION ALL
  SELECT 'account_txns', 'account_id', 'accounts', COUNT(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)), COUNT(*) FILTER (WHERE account_id IS NULL) FROM account_txns UNION ALL
  SELECT 'account_txns', 'related_account_id', 'accounts', COUNT(*) FILTER (WHERE related_account_id IS NOT NULL AND related_account_id NOT IN (SELECT account_id FROM accounts)), COUNT(*) FILTER (WHERE related_account_id IS NULL) FROM account_txns UNION ALL
  SELECT 'account_requests', 'customer_id', 'customers', COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)), COUNT(*) FILTER (WHERE customer_id IS NULL) FROM account_requests UNION ALL
  SELECT 'account_requests', 'branch_id', 'branches', COUNT(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)), COUNT(*) FILTER (WHERE branch_id IS NULL) FROM account_requests UNION ALL
  SELECT 'account_requests', 'account_id', 'accounts', COUNT(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)), COUNT(*) FILTER (WHERE account_id IS NULL) FROM account_requests)
SELECT c AS child_table, cc AS child_column, p AS parent_table, o::BIGINT AS orphan_rows, n::BIGINT AS null_rows FROM r
