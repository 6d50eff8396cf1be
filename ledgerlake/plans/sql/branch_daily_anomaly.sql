-- @clean
, d AS (SELECT branch_id, CAST(transaction_date AS DATE) AS day, SUM(amount) v FROM ct GROUP BY 1, 2),
w AS (SELECT *, SUM(v) OVER (PARTITION BY branch_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) sv,
             COUNT(v) OVER (PARTITION BY branch_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) nv,
             AVG(v::DOUBLE) OVER (PARTITION BY branch_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) m,
             STDDEV_SAMP(v::DOUBLE) OVER (PARTITION BY branch_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) s FROM d),
z AS (SELECT *, (v::DOUBLE - m) / s AS z FROM w WHERE s > 0)
SELECT z.branch_id, b.branch_name, b.state, day, v::DECIMAL(28,2) AS daily_volume, (sign(sv) * ((abs(sv * 100)::HUGEINT * 2 + nv) // (2 * nv)) / 100)::DOUBLE AS rolling_mean, ROUND(s, 2) AS rolling_sd,
       ROUND(z, 3) AS z, CASE WHEN abs(z) >= 4 THEN 'Critical' WHEN abs(z) >= 3 THEN 'High' WHEN abs(z) >= 2 THEN 'Medium' ELSE 'Normal' END AS severity
FROM z JOIN branches b USING (branch_id)
