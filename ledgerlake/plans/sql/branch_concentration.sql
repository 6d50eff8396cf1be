-- @clean
, n AS (SELECT b.branch_name, SUM(amount) v FROM ct JOIN branches b USING (branch_id) GROUP BY 1),
t AS (SELECT SUM(amount) tv FROM ct),
r AS (SELECT *, row_number() OVER (ORDER BY v DESC, branch_name) pos, 100.0 * v::DOUBLE / (SELECT tv FROM t)::DOUBLE AS share FROM n)
SELECT pos::INT AS position, branch_name, v::DECIMAL(28,2) AS volume, share AS share_pct,
       SUM(share) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM r WHERE pos <= 5
