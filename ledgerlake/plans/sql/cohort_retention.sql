-- @clean
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE m FROM ct),
co AS (SELECT customer_id, MIN(m) cohort_month FROM cm GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) n FROM co GROUP BY 1)
SELECT co.cohort_month, ((year(m) - year(co.cohort_month)) * 12 + month(m) - month(co.cohort_month))::INT AS months_since,
       COUNT(*)::BIGINT AS active_customers, sz.n::BIGINT AS cohort_size, ROUND(100.0 * COUNT(*) / sz.n, 2)::DECIMAL(5,2) AS retention_pct
FROM cm JOIN co USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY co.cohort_month, months_since, sz.n
