-- @clean
, p AS (SELECT customer_id, MIN(CAST(transaction_date AS DATE)) f, MAX(CAST(transaction_date AS DATE)) l, COUNT(*) n, SUM(amount) v FROM ct GROUP BY 1),
q AS (SELECT *, (year(l) - year(f)) * 12 + month(l) - month(f) AS m FROM p)
SELECT customer_id, f AS first_txn, l AS last_txn, n::BIGINT AS frequency, v::DECIMAL(28,2) AS lifetime_value, (l - f + 1)::INT AS tenure_days,
       CASE WHEN m <> 0 THEN ROUND(n / m, 2) END::DECIMAL(8,2) AS txns_per_month,
       ROUND(v::DOUBLE / (m + 1) * 24 * (1 - 0.3 * (DATE '2027-01-01' - l) / 365), 2)::DECIMAL(18,2) AS projected_24m,
       NTILE(10) OVER (ORDER BY v DESC, customer_id)::INT AS clv_decile
FROM q
