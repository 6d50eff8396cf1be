-- @clean
, s AS (SELECT customer_id, COUNT(*) n, AVG(amount::DOUBLE) m, STDDEV_SAMP(amount::DOUBLE) sd FROM ct GROUP BY 1 HAVING COUNT(*) >= 30),
z AS (SELECT transaction_id, customer_id, amount, m, sd, (amount::DOUBLE - m) / sd AS z FROM ct JOIN s USING (customer_id) WHERE sd > 0)
SELECT transaction_id, customer_id, amount, m AS customer_mean, sd AS customer_sd, z,
       CASE WHEN abs(z) >= 5 THEN 'Critical' ELSE 'High' END AS risk_tier
FROM z WHERE abs(z) >= 3 ORDER BY abs(z) DESC, transaction_id LIMIT 200
