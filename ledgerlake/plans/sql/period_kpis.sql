-- @clean
, t AS (SELECT CASE WHEN CAST(transaction_date AS DATE) >= DATE '2026-10-01' THEN 'current' ELSE 'prior' END p, * FROM ct
        WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'),
a AS (SELECT p, SUM(amount)::DOUBLE vol, COUNT(*)::DOUBLE n, COUNT(DISTINCT account_id)::DOUBLE acc, COUNT(DISTINCT customer_id)::DOUBLE cus FROM t GROUP BY 1),
c AS (SELECT * FROM a WHERE p = 'current'), r AS (SELECT * FROM a WHERE p = 'prior'),
m AS (
  SELECT 'volume' metric, COALESCE((SELECT vol FROM c), 0) cv, COALESCE((SELECT vol FROM r), 0) pv UNION ALL
  SELECT 'transactions', COALESCE((SELECT n FROM c), 0), COALESCE((SELECT n FROM r), 0) UNION ALL
  SELECT 'avg_ticket', (SELECT vol / n FROM c), (SELECT vol / n FROM r) UNION ALL
  SELECT 'active_accounts', COALESCE((SELECT acc FROM c), 0), COALESCE((SELECT acc FROM r), 0) UNION ALL
  SELECT 'active_customers', COALESCE((SELECT cus FROM c), 0), COALESCE((SELECT cus FROM r), 0))
SELECT metric, cv AS current_value, pv AS prior_value, ROUND(CASE WHEN pv <> 0 THEN 100 * (cv - pv) / pv END, 2) AS pct_change FROM m
