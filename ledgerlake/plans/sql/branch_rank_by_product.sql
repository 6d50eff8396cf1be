-- @clean
, g AS (SELECT account_type, branch_id, SUM(amount) v FROM ct GROUP BY 1, 2)
SELECT account_type, g.branch_id, b.branch_name, v::DECIMAL(28,2) AS volume, RANK() OVER (PARTITION BY account_type ORDER BY v DESC)::INT AS type_rank
FROM g JOIN branches b USING (branch_id)
