-- @clean
, mv AS (
  SELECT account_id, transaction_id, transaction_date, transaction_type, 0 AS incoming,
         CASE WHEN transaction_type = 'Transfer' THEN related_account_id END AS counterparty_id,
         CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END AS movement
  FROM ct WHERE transaction_type IN ('Deposit', 'Withdrawal', 'Payment', 'Transfer')
  UNION ALL
  SELECT related_account_id, transaction_id, transaction_date, transaction_type, 1, account_id, amount FROM ct
  WHERE transaction_type = 'Transfer' AND related_account_id IN (SELECT account_id FROM accounts))
SELECT mv.account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS statement_month,
       row_number() OVER (PARTITION BY mv.account_id, date_trunc('month', transaction_date) ORDER BY transaction_date, transaction_id, incoming) AS line_no,
       transaction_id, transaction_date, transaction_type, counterparty_id, movement,
       (a.balance + SUM(movement) OVER (PARTITION BY mv.account_id ORDER BY transaction_date, transaction_id, incoming
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,2) AS balance_after
FROM mv JOIN accounts a ON a.account_id = mv.account_id
