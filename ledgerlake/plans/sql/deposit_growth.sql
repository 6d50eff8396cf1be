-- @clean
, m AS (SELECT date_trunc('month', transaction_date)::DATE AS month_start, SUM(amount) v FROM ct WHERE transaction_type = 'Deposit' GROUP BY 1),
l AS (SELECT *, LAG(v) OVER (ORDER BY month_start) p FROM m)
SELECT month_start, v::DECIMAL(28,2) AS deposit_volume, p::DECIMAL(28,2) AS prev_volume,
       ROUND(CASE WHEN p <> 0 THEN (v - p)::DOUBLE * 100 / p::DOUBLE END, 2) AS growth_pct
FROM l
