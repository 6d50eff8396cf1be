WITH t AS (
  SELECT 'account_txns' table_name, MAX(transaction_date)::TIMESTAMP latest FROM account_txns UNION ALL
  SELECT 'txn_feed', MAX(arrived_at)::TIMESTAMP FROM txn_feed UNION ALL
  SELECT 'account_requests', MAX(requested_at)::TIMESTAMP FROM account_requests UNION ALL
  SELECT 'customer_updates', MAX(changed_on)::TIMESTAMP FROM customer_updates UNION ALL
  SELECT 'loans', MAX(start_date)::TIMESTAMP FROM loans UNION ALL
  SELECT 'accounts', MAX(open_date)::TIMESTAMP FROM accounts UNION ALL
  SELECT 'customers', MAX(join_date)::TIMESTAMP FROM customers)
SELECT table_name, latest, floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(latest)) / 86400000000.0)::BIGINT AS age_days FROM t
