WITH p AS (
  SELECT account_id, customer_id, MAX(CASE WHEN role = 'Primary' THEN 1 ELSE 0 END) pr FROM account_owners
  WHERE account_id IN (SELECT account_id FROM accounts) AND customer_id IN (SELECT customer_id FROM customers)
  GROUP BY 1, 2)
SELECT account_id, customer_id, CASE WHEN pr = 1 THEN 'Primary' ELSE 'Joint' END AS role,
       ROUND(100.0 / COUNT(*) OVER (PARTITION BY account_id), 2) AS ownership_pct
FROM p
