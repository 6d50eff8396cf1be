-- @clean
SELECT branch_id, (year(transaction_date) * 100 + month(transaction_date))::INT AS year_month, COUNT(*)::BIGINT AS transaction_count,
       SUM(amount)::DECIMAL(28,2) AS total_volume,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0)::DECIMAL(28,2) AS deposit_volume,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0)::DECIMAL(28,2) AS withdrawal_volume,
       COUNT(DISTINCT customer_id)::BIGINT AS unique_customers
FROM ct GROUP BY 1, 2
