-- @clean
, z AS (SELECT customer_id, AVG(amount::DOUBLE) AS m, STDDEV_SAMP(amount::DOUBLE) AS sd FROM ct GROUP BY 1),
f AS (SELECT transaction_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount::DOUBLE AS amount,
             COALESCE((amount::DOUBLE - m) / NULLIF(sd, 0), 0) AS z, (SUM(amount) OVER w)::DOUBLE AS window5_volume,
             len(list_distinct(list(branch_id) OVER w))::DOUBLE AS window5_branches, (isodow(transaction_date) >= 6)::INT::DOUBLE AS is_weekend
      FROM ct JOIN z USING (customer_id)
      WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
v AS (SELECT month, year(month) AS y, feature, round(value, 6) AS value
      FROM (UNPIVOT f ON amount, z, window5_volume, window5_branches, is_weekend INTO NAME feature VALUE value)),
ranked AS (SELECT feature, y, value, row_number() OVER (PARTITION BY feature, y ORDER BY value) AS rn, COUNT(*) OVER (PARTITION BY feature, y) AS n FROM v),
edges AS (SELECT feature, y, k, MIN(value) AS edge FROM ranked, (SELECT unnest(range(1, 10)) AS k) WHERE rn * 10 >= k * n GROUP BY ALL),
el AS (SELECT feature, y, list(edge) AS edges FROM edges GROUP BY ALL),
p AS (SELECT feature, y, len(list_filter(edges, lambda e: e < value)) AS b, COUNT(*) AS c FROM v JOIN el USING (feature, y) GROUP BY ALL),
q AS (SELECT v.feature, month, el.y, len(list_filter(edges, lambda e: e < value)) AS b, COUNT(*) AS c FROM v JOIN el ON el.feature = v.feature AND el.y = v.y - 1 GROUP BY ALL),
m AS (SELECT feature, month, y, SUM(c) AS n FROM q GROUP BY ALL),
s AS (SELECT m.feature, m.month, n, greatest(COALESCE(p.c, 0) / (SELECT SUM(c) FROM p r WHERE r.feature = m.feature AND r.y = m.y), 0.0001) AS ps,
             greatest(COALESCE(q.c, 0) / m.n, 0.0001) AS qs
      FROM m CROSS JOIN (SELECT unnest(range(0, 10)) AS b) bins
      LEFT JOIN p ON p.feature = m.feature AND p.y = m.y AND p.b = bins.b LEFT JOIN q ON q.feature = m.feature AND q.month = m.month AND q.b = bins.b)
SELECT month, feature, n::BIGINT AS row_count, SUM((qs - ps) * ln(qs / ps)) AS psi,
       CASE WHEN SUM((qs - ps) * ln(qs / ps)) < 0.1 THEN 'stable' WHEN SUM((qs - ps) * ln(qs / ps)) < 0.25 THEN 'watch' ELSE 'retrain' END AS status
FROM s GROUP BY ALL
