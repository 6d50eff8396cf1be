-- @clean
, g AS (SELECT b.branch_name, SUM(amount) v, SUM(amount)::DOUBLE / COUNT(*) t, COUNT(DISTINCT customer_id) c FROM ct JOIN branches b USING (branch_id) GROUP BY 1),
r AS (SELECT *, (RANK() OVER (ORDER BY v) + (COUNT(*) OVER (PARTITION BY v) - 1) / 2.0) / COUNT(*) OVER () rv,
             (RANK() OVER (ORDER BY t) + (COUNT(*) OVER (PARTITION BY t) - 1) / 2.0) / COUNT(*) OVER () rt,
             (RANK() OVER (ORDER BY c) + (COUNT(*) OVER (PARTITION BY c) - 1) / 2.0) / COUNT(*) OVER () rc FROM g)
SELECT branch_name, v::DECIMAL(28,2) AS volume, t AS avg_ticket, c::BIGINT AS customers, 100 * (0.5 * rv + 0.3 * rt + 0.2 * rc) AS profitability_score
FROM r ORDER BY profitability_score DESC, branch_name LIMIT 10
