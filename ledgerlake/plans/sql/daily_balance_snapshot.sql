-- @clean
, mv AS (
  SELECT account_id, CAST(transaction_date AS DATE) AS day,
         CASE WHEN transaction_type = 'Deposit' THEN amount WHEN transaction_type IN ('Withdrawal', 'Payment', 'Transfer') THEN -amount END AS d
  FROM ct WHERE transaction_type IN ('Deposit', 'Withdrawal', 'Payment', 'Transfer')
  UNION ALL
  SELECT related_account_id, CAST(transaction_date AS DATE), amount FROM ct
  WHERE transaction_type = 'Transfer' AND related_account_id IN (SELECT account_id FROM accounts)),
daily AS (SELECT account_id, day, SUM(d) d FROM mv GROUP BY 1, 2),
span AS (SELECT account_id, MIN(day) lo, GREATEST(MAX(day), DATE '2026-12-31') hi FROM daily GROUP BY 1),
days AS (SELECT account_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS snapshot_date FROM span),
j AS (SELECT days.account_id, snapshot_date, COALESCE(daily.d, 0) d FROM days LEFT JOIN daily ON daily.account_id = days.account_id AND daily.day = days.snapshot_date)
SELECT j.account_id, snapshot_date,
       (a.balance + SUM(d) OVER (PARTITION BY j.account_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,2) AS end_of_day_balance
FROM j JOIN accounts a ON a.account_id = j.account_id
