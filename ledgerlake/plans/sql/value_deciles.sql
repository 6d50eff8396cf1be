-- @clean
, m AS (SELECT customer_id, SUM(amount)::DOUBLE v FROM ct GROUP BY 1),
e AS (SELECT DISTINCT unnest(quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) q FROM m),
b AS (SELECT m.*, 1 + (SELECT COUNT(*) FROM e WHERE e.q < m.v) AS decile FROM m)
SELECT decile::INT AS decile, COUNT(*)::BIGINT AS customers, AVG(v) AS mean_monetary FROM b GROUP BY 1
