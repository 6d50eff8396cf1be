-- @clean
, a AS (SELECT branch_id, SUM(amount) v, COUNT(*) c, COUNT(DISTINCT customer_id) uc, COUNT(DISTINCT account_id) ua FROM ct GROUP BY 1),
j AS (SELECT b.branch_id, b.branch_name, b.state, a.v, COALESCE(a.c, 0) c, COALESCE(a.uc, 0) uc, COALESCE(a.ua, 0) ua, a.v::DOUBLE / a.c AS t
      FROM branches b LEFT JOIN a USING (branch_id)),
r AS (SELECT *, PERCENT_RANK() OVER (ORDER BY v ASC NULLS FIRST) pv, PERCENT_RANK() OVER (ORDER BY uc ASC NULLS FIRST) pc,
             PERCENT_RANK() OVER (ORDER BY t ASC NULLS FIRST) pt FROM j)
SELECT branch_id, branch_name, state, v::DECIMAL(28,2) AS volume, c::BIGINT AS txn_count, uc::BIGINT AS unique_customers, ua::BIGINT AS unique_accounts,
       t AS avg_ticket, pv AS volume_percentile, pc AS customers_percentile, pt AS ticket_percentile,
       ROUND(100 * (0.4 * pv + 0.4 * pc + 0.2 * pt), 2)::DECIMAL(6,2) AS efficiency_score,
       RANK() OVER (PARTITION BY state ORDER BY v DESC NULLS LAST)::INT AS rank_in_state
FROM r
