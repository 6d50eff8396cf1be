-- @clean
, mx AS (SELECT MAX(transaction_date) t FROM ct)
SELECT customer_id, floor((epoch_us((SELECT t FROM mx)) - epoch_us(MAX(transaction_date))) / 86400000000.0)::INT AS recency,
       COUNT(*)::BIGINT AS frequency, SUM(amount)::DECIMAL(28,2) AS monetary
FROM ct GROUP BY customer_id
