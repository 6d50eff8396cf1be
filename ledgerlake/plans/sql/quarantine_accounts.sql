SELECT *, len(failed_rules) > 0 AS quarantined FROM (
SELECT account_id,
  list_filter([CASE WHEN account_type NOT IN ('Checking', 'Savings', 'Credit') THEN 'bad_type' END,
               CASE WHEN status NOT IN ('Active', 'Closed', 'Suspended') THEN 'bad_status' END,
               CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer' END,
               CASE WHEN branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM branches) THEN 'unknown_branch' END], lambda x: x IS NOT NULL) AS failed_rules
FROM accounts
)
