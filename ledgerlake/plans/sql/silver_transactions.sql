SELECT transaction_id, account_id, transaction_type, amount, CAST(transaction_date AS TIMESTAMP) AS transaction_date, description, related_account_id FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, amount, account_id, transaction_type NULLS FIRST,
             description NULLS FIRST, related_account_id NULLS FIRST) AS rn
  FROM account_txns WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND account_id IS NOT NULL) WHERE rn = 1
