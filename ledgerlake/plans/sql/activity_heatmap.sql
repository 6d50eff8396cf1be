-- @clean
SELECT isodow(transaction_date)::INT AS weekday_num, dayname(transaction_date) AS weekday, hour(transaction_date)::INT AS hour,
       SUM(amount)::DECIMAL(28,2) AS total_volume, COUNT(*)::BIGINT AS transaction_count
FROM ct GROUP BY ALL
