-- @clean
, s AS (SELECT customer_id, AVG(amount::DOUBLE) m, STDDEV_SAMP(amount::DOUBLE) sd FROM ct GROUP BY 1),
z AS (SELECT ct.*, CASE WHEN sd > 0 THEN (amount::DOUBLE - m) / sd ELSE 0 END AS z FROM ct JOIN s USING (customer_id)),
r AS (SELECT *, LEAST(8 * abs(z), 60) + CASE WHEN amount BETWEEN 9000 AND 9999 THEN 25 ELSE 0 END
         + CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 5 ELSE 0 END AS risk FROM z)
SELECT COUNT(*) FILTER (WHERE abs(z) >= 3)::BIGINT AS high_z_rows, COUNT(*) FILTER (WHERE amount BETWEEN 9000 AND 9999)::BIGINT AS near_threshold_rows,
       quantile_cont(risk, 0.5) AS median_score, COUNT(*) FILTER (WHERE risk >= 70)::BIGINT AS high_risk_rows
FROM r
