-- @clean
, f AS (SELECT source_file, line_no, arrived_at, NULLIF(transaction_id, '') AS transaction_id,
          CASE WHEN regexp_matches(trim(account_id), '^[0-9]+$') THEN trim(account_id)::BIGINT END AS account_id,
          NULLIF(transaction_type, '') AS transaction_type,
          CASE WHEN regexp_matches(amount, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN amount::DECIMAL(18,2) END AS amount,
          CASE WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_date
        FROM txn_feed),
ok AS (SELECT f.*, a.customer_id, a.branch_id FROM f JOIN accounts a ON a.account_id = f.account_id
       WHERE f.amount IS NOT NULL AND f.transaction_date IS NOT NULL AND f.transaction_id IS NOT NULL
         AND a.customer_id IN (SELECT customer_id FROM customers) AND a.branch_id IN (SELECT branch_id FROM branches)),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, source_file, line_no) rn FROM ok) WHERE rn = 1)
SELECT transaction_id, strftime(transaction_date, '%Y%m%d')::INT AS date_key, customer_id, account_id, branch_id, transaction_type, amount
FROM first WHERE transaction_id NOT IN (SELECT transaction_id FROM ct)
