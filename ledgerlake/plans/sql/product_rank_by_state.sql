-- @clean
, g AS (SELECT c.state, ct.account_type, COUNT(DISTINCT ct.account_id) accounts, SUM(amount) v FROM ct JOIN customers c USING (customer_id) GROUP BY 1, 2)
SELECT state, account_type, accounts::BIGINT AS accounts, v::DECIMAL(28,2) AS total_volume,
       RANK() OVER (PARTITION BY state ORDER BY v DESC)::INT AS state_rank
FROM g
