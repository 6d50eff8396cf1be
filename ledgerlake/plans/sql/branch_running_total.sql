-- @clean
, lm AS (SELECT date_trunc('month', MAX(transaction_date)) m FROM ct),
d AS (SELECT b.branch_name, CAST(transaction_date AS DATE) AS day, SUM(amount) v FROM ct JOIN branches b USING (branch_id)
      WHERE date_trunc('month', transaction_date) = (SELECT m FROM lm) GROUP BY 1, 2)
SELECT branch_name, day, v::DECIMAL(28,2) AS daily_volume,
       SUM(v) OVER (PARTITION BY branch_name ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS running_volume
FROM d
