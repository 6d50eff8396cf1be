-- @clean
SELECT transaction_id, strftime(transaction_date, '%Y%m%d')::INT AS date_key, customer_id, account_id, branch_id, transaction_type, amount FROM ct
