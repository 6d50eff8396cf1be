SELECT transaction_id, account_id, transaction_type, amount, related_account_id,
  list_filter([CASE WHEN transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Payment') THEN 'bad_type' END,
               CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
               CASE WHEN related_account_id = account_id THEN 'self_transfer' END], lambda x: x IS NOT NULL) AS failed_rules,
  len(failed_rules) > 0 AS quarantined
FROM account_txns
