-- @clean
, s AS (SELECT customer_id, AVG(amount::DOUBLE) m, STDDEV_SAMP(amount::DOUBLE) sd FROM ct GROUP BY 1)
SELECT transaction_id, customer_id, amount::DOUBLE AS amount, CASE WHEN sd > 0 THEN (amount::DOUBLE - m) / sd ELSE 0 END AS z,
       SUM(amount) OVER w::DOUBLE AS window5_volume, COUNT(DISTINCT branch_id) OVER w AS window5_branches,
       (dayofweek(transaction_date) IN (0, 6))::INT AS is_weekend
FROM ct JOIN s USING (customer_id)
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
