-- @clean
, s AS (SELECT COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0) d, COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0) w FROM ct)
SELECT d::DECIMAL(28,2) AS deposits, w::DECIMAL(28,2) AS withdrawals, (d - w)::DECIMAL(28,2) AS net, CASE WHEN d - w >= 0 THEN 'Inflow' ELSE 'Outflow' END AS direction FROM s
