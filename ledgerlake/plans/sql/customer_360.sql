-- @clean
, act AS (SELECT customer_id, COUNT(*) c, SUM(amount) v, MAX(transaction_date) la, COUNT(DISTINCT account_id) aa FROM ct GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.city, c.state, COALESCE(act.c, 0)::BIGINT AS transaction_count,
       COALESCE(act.v, 0)::DECIMAL(28,2) AS total_volume, ROUND(act.v::DOUBLE / act.c, 2) AS avg_ticket, act.la AS last_activity,
       (DATE '2027-01-01' - CAST(act.la AS DATE))::INT AS days_since_activity, COALESCE(act.aa, 0)::BIGINT AS active_accounts
FROM customers c LEFT JOIN act USING (customer_id)
