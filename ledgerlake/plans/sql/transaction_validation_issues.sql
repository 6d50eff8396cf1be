WITH s AS (
  SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) nid, COUNT(*) FILTER (WHERE account_id IS NULL) nacc, COUNT(*) FILTER (WHERE amount IS NULL) namt,
         COUNT(*) - COUNT(DISTINCT transaction_id) - MAX(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) dup,
         COUNT(*) FILTER (WHERE NOT (amount BETWEEN 0.01 AND 1000000000)) rng,
         COUNT(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts)) fk
  FROM account_txns),
r AS (
  SELECT 'transaction_id' column_name, 'not_null' rule, 'critical' severity, nid issue_count FROM s UNION ALL
  SELECT 'account_id', 'not_null', 'critical', nacc FROM s UNION ALL
  SELECT 'amount', 'not_null', 'critical', namt FROM s UNION ALL
  SELECT 'transaction_id', 'unique', 'critical', dup FROM s UNION ALL
  SELECT 'amount', 'range', 'warning', rng FROM s UNION ALL
  SELECT 'account_id', 'fk', 'critical', fk FROM s)
SELECT column_name, rule, severity, issue_count::BIGINT AS issue_count FROM r WHERE issue_count > 0
