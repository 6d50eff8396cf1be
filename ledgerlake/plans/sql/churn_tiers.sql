-- @clean
, mx AS (SELECT MAX(transaction_date) t FROM ct),
p AS (SELECT customer_id, MAX(transaction_date) l, SUM(amount) v, COUNT(*) c FROM ct GROUP BY 1),
d AS (SELECT *, floor(epoch_us((SELECT t FROM mx)) / 86400000000.0 - epoch_us(l) / 86400000000.0) AS days FROM p),
tiers AS (SELECT * FROM (VALUES ('Active', 0, 14), ('Watch', 15, 44), ('Medium', 45, 89), ('High', 90, 179), ('Critical', 180, 9999)) t(name, lo, hi))
SELECT name AS churn_tier, COUNT(d.customer_id)::BIGINT AS customers, COALESCE(SUM(v), 0)::DECIMAL(28,2) AS total_volume, COALESCE(SUM(c), 0)::BIGINT AS transaction_count
FROM tiers LEFT JOIN d ON d.days BETWEEN tiers.lo AND tiers.hi GROUP BY name
