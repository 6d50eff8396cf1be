WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, amount, account_id, transaction_type NULLS FIRST,
               description NULLS FIRST, related_account_id NULLS FIRST) AS rn
    FROM account_txns WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND account_id IS NOT NULL) WHERE rn = 1)
SELECT s.transaction_id, s.account_id, a.customer_id AS source_customer_id,
       CASE WHEN a.customer_id IN (SELECT customer_id FROM customer_updates) THEN a.customer_id ELSE -1 END AS resolved_customer_id,
       a.customer_id IN (SELECT customer_id FROM customer_updates) AS is_resolved
FROM silver s JOIN accounts a ON s.account_id = a.account_id
WHERE a.branch_id IN (SELECT branch_id FROM branches) AND a.customer_id NOT IN (SELECT customer_id FROM customers)
