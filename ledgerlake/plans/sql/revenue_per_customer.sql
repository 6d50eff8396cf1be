-- @clean
SELECT COALESCE(SUM(amount), 0)::DECIMAL(28,2) AS total_volume, COUNT(DISTINCT customer_id)::BIGINT AS active_customers,
       CASE WHEN COUNT(DISTINCT customer_id) > 0 THEN SUM(amount)::DOUBLE / COUNT(DISTINCT customer_id) END AS revenue_per_customer FROM ct
