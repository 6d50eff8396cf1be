-- @clean
, h AS (SELECT hour(transaction_date) h, COUNT(*) c FROM ct GROUP BY 1)
SELECT ROUND(100.0 * COUNT(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) / COUNT(*), 2) AS weekend_pct,
       (SELECT h FROM h ORDER BY c DESC, h LIMIT 1)::INT AS busiest_hour,
       ROUND(COUNT(*) / COUNT(DISTINCT CAST(transaction_date AS DATE)), 2) AS avg_txns_per_active_day
FROM ct
