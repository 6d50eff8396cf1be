-- @clean
, months AS (SELECT unnest(generate_series(date_trunc('month', MIN(transaction_date)), date_trunc('month', MAX(transaction_date)), INTERVAL 1 MONTH))::DATE AS month_start FROM ct),
dep AS (SELECT date_trunc('month', transaction_date)::DATE m, SUM(amount) v FROM ct WHERE transaction_type = 'Deposit' GROUP BY 1),
act AS (SELECT date_trunc('month', transaction_date)::DATE m, COUNT(DISTINCT customer_id) a FROM ct GROUP BY 1),
orig AS (SELECT date_trunc('month', start_date)::DATE m, SUM(principal_amount) p FROM loans GROUP BY 1),
j AS (SELECT month_start, COALESCE(dep.v, 0) dv, COALESCE(orig.p, 0) lo, COALESCE(act.a, 0) ac FROM months
      LEFT JOIN dep ON dep.m = month_start LEFT JOIN orig ON orig.m = month_start LEFT JOIN act ON act.m = month_start),
l AS (SELECT *, LAG(dv) OVER (ORDER BY month_start) pdv, LAG(lo) OVER (ORDER BY month_start) plo, LAG(ac, 12) OVER (ORDER BY month_start) pac FROM j)
SELECT month_start, dv::DECIMAL(28,2) AS deposit_volume, ROUND(CASE WHEN pdv <> 0 THEN (dv - pdv)::DOUBLE * 100 / pdv::DOUBLE END, 2) AS deposit_growth_pct,
       lo::DECIMAL(28,2) AS loan_originations, ROUND(CASE WHEN plo <> 0 THEN (lo - plo)::DOUBLE * 100 / plo::DOUBLE END, 2) AS loan_growth_pct,
       ac::BIGINT AS active_customers, ROUND(CASE WHEN pac <> 0 THEN (ac - pac)::DOUBLE * 100 / pac END, 2) AS active_customers_yoy_pct
FROM l
