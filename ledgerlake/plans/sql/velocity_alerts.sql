-- @clean
, w AS (SELECT customer_id, transaction_id, transaction_date,
          SUM(amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) s,
          COUNT(*) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) c
        FROM ct)
SELECT customer_id, transaction_id, transaction_date, s::DECIMAL(28,2) AS window_sum, c::BIGINT AS window_count, ROUND(s::DOUBLE / 5, 2) AS window_avg
FROM w WHERE c = 5 AND s > 50000 ORDER BY s DESC, customer_id, transaction_id LIMIT 100
