WITH r AS (SELECT DISTINCT ON (request_id) * FROM account_requests WHERE action = 'Open' ORDER BY request_id),
x AS (SELECT r.*, CASE WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                      WHEN r.branch_id IS NULL OR r.branch_id NOT IN (SELECT branch_id FROM branches) THEN 'unknown_branch'
                      WHEN r.account_type IS NULL OR r.account_type NOT IN ('Checking', 'Savings', 'Credit') THEN 'bad_type' END AS reason
      FROM r),
base AS (SELECT GREATEST(MAX(account_id), 999999999) b FROM accounts),
ok AS (SELECT request_id, (SELECT b FROM base) + row_number() OVER (ORDER BY request_id) AS new_id FROM x WHERE reason IS NULL)
SELECT x.request_id, x.customer_id, x.branch_id, x.account_type, x.reason IS NULL AS accepted, x.reason, ok.new_id::BIGINT AS new_account_id,
       CASE WHEN x.reason IS NULL THEN CAST(x.requested_at AS DATE) END AS open_date,
       CASE WHEN x.reason IS NULL THEN (CASE WHEN x.amount > 0 THEN x.amount ELSE 0 END) END::DECIMAL(18,2) AS opening_balance,
       COALESCE(x.reason IS NULL AND x.amount > 0, FALSE) AS deposit_created
FROM x LEFT JOIN ok USING (request_id)
