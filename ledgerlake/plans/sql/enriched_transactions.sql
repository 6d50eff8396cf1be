-- @clean
SELECT transaction_id, transaction_date, transaction_type, amount, account_id, account_type, account_status, customer_id, c.state AS customer_state,
       CASE WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 0 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 24 THEN '18-24'
            WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 24 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 35 THEN '25-35'
            WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 35 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 50 THEN '36-50'
            WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 50 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 150 THEN '51+' END AS age_group,
       branch_id, b.branch_name, b.state AS branch_state, year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter,
       monthname(transaction_date) AS month_name, date_trunc('month', transaction_date)::DATE AS month_start, hour(transaction_date)::INT AS hour,
       dayofweek(transaction_date) IN (0, 6) AS is_weekend
FROM ct LEFT JOIN customers c USING (customer_id) LEFT JOIN branches b USING (branch_id)
