-- @clean
SELECT c.first_name, c.last_name, c.state, COUNT(*)::BIGINT AS transaction_count, SUM(amount)::DECIMAL(28,2) AS total_volume
FROM ct JOIN customers c USING (customer_id)
WHERE transaction_type IN ('Deposit', 'Transfer')
GROUP BY 1, 2, 3
ORDER BY total_volume DESC, first_name NULLS FIRST, last_name NULLS FIRST, state NULLS FIRST
LIMIT 10
