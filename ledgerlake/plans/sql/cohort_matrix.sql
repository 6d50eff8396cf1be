-- @clean
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE m FROM ct),
co AS (SELECT customer_id, MIN(m) cohort_month FROM cm GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) n FROM co GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT MIN(m) FROM cm), (SELECT MAX(m) FROM cm), INTERVAL 1 MONTH))::DATE AS month),
act AS (SELECT cohort_month, m AS month, COUNT(*) a FROM cm JOIN co USING (customer_id) GROUP BY 1, 2)
SELECT sz.cohort_month, months.month, ROUND(100.0 * COALESCE(a, 0) / n, 2) AS retention_pct
FROM sz CROSS JOIN months LEFT JOIN act ON act.cohort_month = sz.cohort_month AND act.month = months.month
