-- @clean
, t AS (SELECT branch_id, COUNT(*) n FROM ct GROUP BY 1), e AS (SELECT branch_id, COUNT(*) m FROM employees GROUP BY 1)
SELECT b.branch_id, COALESCE(n, 0)::BIGINT AS transactions, COALESCE(m, 0)::BIGINT AS employees,
       CASE WHEN COALESCE(m, 0) > 0 THEN COALESCE(n, 0)::DOUBLE / m END AS txns_per_employee
FROM branches b LEFT JOIN t USING (branch_id) LEFT JOIN e USING (branch_id)
