-- @clean
, cb AS (SELECT customer_id, branch_id, SUM(amount) cv FROM ct GROUP BY 1, 2)
SELECT customer_id, branch_id, cv::DECIMAL(28,2) AS customer_volume, SUM(cv) OVER (PARTITION BY branch_id)::DECIMAL(28,2) AS branch_volume,
       CASE WHEN SUM(cv) OVER (PARTITION BY branch_id) <> 0 THEN 100.0 * cv::DOUBLE / (SUM(cv) OVER (PARTITION BY branch_id))::DOUBLE END AS wallet_share_pct
FROM cb
