-- @clean
, m AS (SELECT b.branch_name, date_trunc('month', transaction_date)::DATE ms, SUM(amount) v FROM ct JOIN branches b USING (branch_id) GROUP BY 1, 2),
span AS (SELECT branch_name, MIN(ms) lo, MAX(ms) hi FROM m GROUP BY 1),
sp AS (SELECT branch_name, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE ms FROM span),
j AS (SELECT sp.branch_name, sp.ms, LAST_VALUE(m.v IGNORE NULLS) OVER (PARTITION BY sp.branch_name ORDER BY sp.ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE y
      FROM sp LEFT JOIN m USING (branch_name, ms)),
k AS (SELECT *, row_number() OVER (PARTITION BY branch_name ORDER BY ms) i, COUNT(*) OVER (PARTITION BY branch_name) n FROM j),
s AS (SELECT branch_name, MAX(n) n, MAX(ms) last, AVG(y) FILTER (WHERE i > n - LEAST(12, n)) base,
             (AVG(y) FILTER (WHERE i > n - 3) - AVG(y) FILTER (WHERE i <= 3)) / MAX(n) trend FROM k GROUP BY 1 HAVING MAX(n) >= 6)
SELECT branch_name, h::INT AS step, (last + to_months(h))::DATE AS month_start, base + h * trend AS forecast FROM s, range(1, 13) r(h)
