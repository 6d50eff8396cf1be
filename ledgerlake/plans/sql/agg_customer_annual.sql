-- @clean
SELECT customer_id, year(transaction_date)::INT AS year_value, COUNT(*)::BIGINT AS transaction_count, SUM(amount)::DECIMAL(28,2) AS total_volume,
       ROUND(SUM(amount)::DOUBLE / COUNT(*), 2) AS avg_ticket
FROM ct GROUP BY 1, 2
