-- @clean
SELECT hour(transaction_date)::INT AS hour, COUNT(*)::BIGINT AS transaction_count FROM ct GROUP BY 1
