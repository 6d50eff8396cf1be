-- @clean
SELECT DISTINCT customer_id, branch_id, CAST(transaction_date AS DATE) AS visit_date, strftime(transaction_date, '%Y%m%d')::INT AS date_key FROM ct
