-- @clean
, m AS (SELECT b.branch_name, date_trunc('month', transaction_date)::DATE ms, SUM(amount) v FROM ct JOIN branches b USING (branch_id) GROUP BY 1, 2),
span AS (SELECT branch_name, MIN(ms) lo, MAX(ms) hi FROM m GROUP BY 1),
sp AS (SELECT branch_name, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE ms FROM span),
j AS (SELECT sp.branch_name, sp.ms, m.v FROM sp LEFT JOIN m USING (branch_name, ms)),
f AS (SELECT branch_name, ms, v IS NULL AS is_filled,
        LAST_VALUE(v IGNORE NULLS) OVER (PARTITION BY branch_name ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) vol,
        COUNT(*) OVER (PARTITION BY branch_name) n FROM j)
SELECT branch_name, ms AS month_start, vol::DECIMAL(28,2) AS volume, is_filled FROM f WHERE n >= 6
