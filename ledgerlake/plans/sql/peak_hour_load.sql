-- @clean
SELECT hour(transaction_date)::INT AS peak_hour, COUNT(*)::BIGINT AS peak_count FROM ct GROUP BY 1 ORDER BY peak_count DESC, peak_hour LIMIT 1
