-- @clean
SELECT b.branch_name, b.state AS branch_state, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       c.state AS customer_state, transaction_type, COUNT(*)::BIGINT AS transaction_count, SUM(amount)::DECIMAL(28,2) AS total_volume
FROM ct JOIN branches b USING (branch_id) JOIN customers c USING (customer_id)
WHERE transaction_type IN ('Deposit', 'Withdrawal')
GROUP BY ALL
