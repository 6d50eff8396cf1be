-- @clean
, a AS (SELECT customer_id, COUNT(*) n, SUM(amount) v, MAX(CAST(transaction_date AS DATE)) ld FROM ct GROUP BY 1),
j AS (SELECT c.customer_id, COALESCE(n, 0) n, COALESCE(v, 0) v, (DATE '2027-01-01' - ld) d FROM customers c LEFT JOIN a USING (customer_id))
SELECT customer_id, n::BIGINT AS lifetime_txns, v::DECIMAL(28,2) AS lifetime_volume, d::INT AS days_since_last,
  CASE WHEN d IS NULL THEN 'Inactive' WHEN d >= 180 THEN 'Critical' WHEN d >= 90 THEN 'High' WHEN d >= 45 THEN 'Medium' ELSE 'Low' END AS churn_risk_tier,
  ROUND((CASE WHEN d IS NULL THEN 95 WHEN d >= 180 THEN 90 WHEN d >= 90 THEN 70 WHEN d >= 45 THEN 45 WHEN d >= 15 THEN 25 ELSE 10 END)
        - 0.2 * LEAST(0.1 * n, 100), 2)::DECIMAL(6,2) AS churn_risk_score
FROM j
