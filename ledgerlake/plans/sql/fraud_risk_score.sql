-- @clean
, p AS (SELECT customer_id, COUNT(*) n, SUM(amount) v, COUNT(*) FILTER (WHERE amount BETWEEN 9000 AND 9999) near,
        COUNT(DISTINCT branch_id) nb, MAX(amount::DOUBLE) mx, AVG(amount::DOUBLE) mean, COALESCE(STDDEV_SAMP(amount::DOUBLE), 0) sd,
        COUNT(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) wk FROM ct GROUP BY 1)
SELECT customer_id, n::BIGINT AS transaction_count, v::DECIMAL(28,2) AS total_volume, near::BIGINT AS near_threshold_count, nb::BIGINT AS branch_count,
       ROUND(GREATEST(0, LEAST(100,
         (CASE WHEN near >= 5 THEN 30 WHEN near >= 2 THEN 15 ELSE 0 END)
         + (CASE WHEN mx > mean + 4 * sd THEN 25 ELSE 0 END)
         + LEAST(4 * nb, 20)
         + (CASE WHEN wk::DOUBLE / n > 0.5 THEN 15 ELSE 0 END)
         + LEAST(0.05 * n, 10))), 2)::DECIMAL(6,2) AS fraud_risk_score
FROM p
