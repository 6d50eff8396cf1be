-- @clean
, g AS (SELECT b.branch_name, b.state, SUM(amount) v, COUNT(DISTINCT customer_id) c FROM ct JOIN branches b USING (branch_id) GROUP BY 1, 2),
s AS (SELECT state, SUM(v) v, SUM(c) c, COUNT(DISTINCT branch_name) nb FROM g GROUP BY 1)
SELECT state, v::DECIMAL(28,2) AS volume, c::BIGINT AS customers, nb::BIGINT AS branches, row_number() OVER (ORDER BY v DESC, state)::INT AS position FROM s
