-- @clean
, act AS (SELECT branch_id, COUNT(*) c, SUM(amount) v, COUNT(DISTINCT customer_id) uc, COUNT(DISTINCT account_id) ua FROM ct GROUP BY branch_id)
SELECT b.branch_id, b.branch_name, b.state, COALESCE(c, 0)::BIGINT AS transaction_count, COALESCE(v, 0)::DECIMAL(28,2) AS total_volume,
       ROUND(v::DOUBLE / c, 2) AS avg_ticket, COALESCE(uc, 0)::BIGINT AS unique_customers, COALESCE(ua, 0)::BIGINT AS unique_accounts,
       RANK() OVER (ORDER BY COALESCE(v, 0) DESC)::INT AS volume_rank
FROM branches b LEFT JOIN act USING (branch_id)
