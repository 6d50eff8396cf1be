-- @clean
, x AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, c.state AS customer_state, account_type, transaction_type,
               amount, ct.customer_id FROM ct JOIN customers c USING (customer_id))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(account_type) = 0 THEN 'account_type' END,
                 CASE WHEN grouping(transaction_type) = 0 THEN 'transaction_type' END) AS level,
       month, customer_state, account_type, transaction_type, SUM(amount)::DECIMAL(28,2) AS total_volume,
       COUNT(*)::BIGINT AS transaction_count, COUNT(DISTINCT customer_id)::BIGINT AS active_customers
FROM x GROUP BY CUBE (month, customer_state, account_type, transaction_type)
