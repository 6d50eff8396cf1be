-- @clean
, d AS (SELECT unnest(generate_series(MIN(CAST(transaction_date AS DATE)), MAX(CAST(transaction_date AS DATE)), INTERVAL 1 DAY))::DATE AS full_date FROM ct)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, monthname(full_date) AS month_name, day(full_date)::INT AS day_of_month,
       (dayofweek(full_date) + 1)::INT AS day_of_week, dayname(full_date) AS day_name, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
