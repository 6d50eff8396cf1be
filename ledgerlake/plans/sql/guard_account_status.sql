-- @clean
SELECT transaction_id, account_id, account_status, COALESCE(account_status = 'Active', FALSE) AS accepted FROM ct
