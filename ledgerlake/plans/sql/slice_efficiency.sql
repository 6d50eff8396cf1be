-- @clean
, g AS (SELECT b.branch_name, b.state, SUM(amount) v, COUNT(*) n, COUNT(DISTINCT customer_id) c, SUM(amount)::DOUBLE / COUNT(*) t
        FROM ct JOIN branches b USING (branch_id) GROUP BY 1, 2),
r AS (SELECT *, (RANK() OVER (ORDER BY v) + (COUNT(*) OVER (PARTITION BY v) - 1) / 2.0) / COUNT(*) OVER () rv,
             (RANK() OVER (ORDER BY c) + (COUNT(*) OVER (PARTITION BY c) - 1) / 2.0) / COUNT(*) OVER () rc,
             (RANK() OVER (ORDER BY t) + (COUNT(*) OVER (PARTITION BY t) - 1) / 2.0) / COUNT(*) OVER () rt FROM g)
SELECT branch_name, state, v::DECIMAL(28,2) AS volume, n::BIGINT AS txns, c::BIGINT AS customers, t AS avg_ticket,
       100 * (0.4 * rv + 0.4 * rc + 0.2 * rt) AS efficiency_score
FROM r ORDER BY efficiency_score DESC, branch_name, state LIMIT 10
