-- @clean
SELECT COALESCE(SUM(amount), 0)::DECIMAL(28,2) AS total_volume, COUNT(*)::BIGINT AS transaction_count,
       COUNT(DISTINCT customer_id)::BIGINT AS active_customers, COUNT(DISTINCT account_id)::BIGINT AS active_accounts,
       ROUND(SUM(amount)::DOUBLE / COUNT(*), 2) AS avg_ticket,
       COALESCE(SUM(amount) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)), 0)::DECIMAL(28,2) AS weekend_volume,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0)::DECIMAL(28,2) AS deposit_volume,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0)::DECIMAL(28,2) AS withdrawal_volume,
       ROUND(CASE WHEN SUM(amount) <> 0 THEN COALESCE(SUM(amount) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)), 0)::DOUBLE / SUM(amount)::DOUBLE END, 4) AS weekend_share,
       (COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0) - COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0))::DECIMAL(28,2) AS net_flow
FROM ct
