WITH held AS (SELECT customer_id, account_id FROM accounts UNION SELECT customer_id, account_id FROM account_owners),
gone AS (SELECT h.customer_id FROM held h JOIN accounts a ON a.account_id = h.account_id
         GROUP BY 1 HAVING bool_and(COALESCE(a.status = 'Closed', FALSE))),
e AS (SELECT c.*, c.customer_id IN (SELECT customer_id FROM gone)
               AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.customer_id = c.customer_id AND l.status IS DISTINCT FROM 'Paid') AS is_erased FROM customers c)
SELECT customer_id, CASE WHEN NOT is_erased THEN first_name END AS first_name, CASE WHEN NOT is_erased THEN last_name END AS last_name,
       CASE WHEN NOT is_erased THEN email END AS email, CASE WHEN NOT is_erased THEN phone END AS phone, CASE WHEN NOT is_erased THEN address END AS address,
       city, state, zip_code, CASE WHEN NOT is_erased THEN date_of_birth END AS date_of_birth, join_date, is_erased
FROM e
