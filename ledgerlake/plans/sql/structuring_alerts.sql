-- @clean
SELECT ct.customer_id, c.first_name || ' ' || c.last_name AS customer_name, CAST(transaction_date AS DATE) AS day,
       COUNT(*)::BIGINT AS near_threshold_count, SUM(amount)::DECIMAL(28,2) AS near_threshold_volume, 'High' AS risk_tier
FROM ct LEFT JOIN customers c USING (customer_id)
WHERE amount BETWEEN 9000 AND 9999
GROUP BY ct.customer_id, c.first_name, c.last_name, day
HAVING COUNT(*) >= 3
