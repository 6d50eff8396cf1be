-- @clean
, cut AS (SELECT MAX(transaction_date) - INTERVAL 90 DAY AS c FROM ct),
b AS (SELECT customer_id, COUNT(*) n, SUM(amount::DOUBLE) v, AVG(amount::DOUBLE) a, STDDEV_SAMP(amount::DOUBLE) s, MAX(transaction_date) l, MIN(transaction_date) f
      FROM ct WHERE transaction_date <= (SELECT c FROM cut) GROUP BY 1),
after AS (SELECT DISTINCT customer_id FROM ct WHERE transaction_date > (SELECT c FROM cut)),
ac AS (SELECT customer_id, COUNT(*) k FROM accounts GROUP BY 1)
SELECT c.customer_id, COALESCE(n, 0)::BIGINT AS txn_count, COALESCE(v, 0) AS volume, COALESCE(a, 0) AS avg_ticket, COALESCE(s, 0) AS std_ticket,
       COALESCE(floor((epoch_us((SELECT c FROM cut)) - epoch_us(l)) / 86400000000.0), 9999)::INT AS days_since_last,
       COALESCE(floor((epoch_us(l) - epoch_us(f)) / 86400000000.0), 0)::INT AS tenure_days,
       COALESCE(floor((DATE '2027-01-01' - date_of_birth) / 365), 0)::INT AS age_years, COALESCE(k, 0)::BIGINT AS account_count,
       CASE WHEN c.customer_id IN (SELECT customer_id FROM after) THEN 0 ELSE 1 END AS label
FROM customers c LEFT JOIN b USING (customer_id) LEFT JOIN ac USING (customer_id)
