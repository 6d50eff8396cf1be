-- @clean
, f AS (SELECT source_file, line_no, arrived_at, NULLIF(transaction_id, '') AS transaction_id,
          CASE WHEN regexp_matches(trim(account_id), '^[0-9]+$') THEN trim(account_id)::BIGINT END AS account_id,
          NULLIF(transaction_type, '') AS transaction_type,
          CASE WHEN regexp_matches(amount, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN amount::DECIMAL(18,2) END AS amount,
          CASE WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_date
        FROM txn_feed),
step AS (SELECT f.*, CASE WHEN account_id IS NULL OR amount IS NULL OR transaction_date IS NULL OR transaction_id IS NULL THEN 'rejected'
                          WHEN account_id NOT IN (SELECT account_id FROM accounts WHERE customer_id IN (SELECT customer_id FROM customers)
                                                  AND branch_id IN (SELECT branch_id FROM branches)) THEN 'orphan'
                          WHEN transaction_id IN (SELECT transaction_id FROM ct) THEN 'already_loaded' ELSE 'new' END AS s FROM f),
placed AS (SELECT *, row_number() OVER w AS rn, first(source_file) OVER w AS ff, first(line_no) OVER w AS fl,
                  first(account_id) OVER w AS fa, first(amount) OVER w AS fm, first(transaction_type) OVER w AS ft
           FROM step WINDOW w AS (PARTITION BY transaction_id, s ORDER BY arrived_at, source_file, line_no))
SELECT p.source_file, p.line_no, p.transaction_id,
       CASE WHEN s <> 'new' THEN s WHEN rn = 1 THEN 'loaded' ELSE 'repeated' END AS outcome,
       CASE WHEN s = 'new' THEN ff END AS loaded_file, CASE WHEN s = 'new' THEN fl END AS loaded_line,
       CASE WHEN s = 'already_loaded' THEN p.account_id IS DISTINCT FROM ct.account_id OR p.amount IS DISTINCT FROM ct.amount
                                           OR p.transaction_type IS DISTINCT FROM NULLIF(ct.transaction_type, '')
            WHEN s = 'new' AND rn > 1 THEN p.account_id IS DISTINCT FROM fa OR p.amount IS DISTINCT FROM fm OR p.transaction_type IS DISTINCT FROM ft END AS clashes
FROM placed p LEFT JOIN ct ON ct.transaction_id = p.transaction_id AND s = 'already_loaded'
