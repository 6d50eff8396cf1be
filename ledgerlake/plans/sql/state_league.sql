-- @clean
, bc AS (SELECT state, COUNT(*) n FROM branches GROUP BY 1),
a AS (SELECT b.state, COUNT(*) t, SUM(amount) v, COUNT(DISTINCT customer_id) uc FROM ct JOIN branches b USING (branch_id) GROUP BY 1),
j AS (SELECT bc.state, n, COALESCE(t, 0) t, v, COALESCE(uc, 0) uc FROM bc LEFT JOIN a USING (state))
SELECT state, n::BIGINT AS branch_count, t::BIGINT AS total_transactions, v::DECIMAL(28,2) AS total_volume,
       CASE WHEN t > 0 THEN v::DOUBLE / t END AS avg_ticket, uc::BIGINT AS unique_customers,
       RANK() OVER (ORDER BY v DESC NULLS LAST)::INT AS volume_rank, RANK() OVER (ORDER BY uc DESC)::INT AS customer_rank
FROM j
