WITH p AS (SELECT DISTINCT account_id, customer_id FROM account_owners
           WHERE account_id IN (SELECT account_id FROM accounts) AND customer_id IN (SELECT customer_id FROM customers)),
c AS (SELECT p.customer_id, COUNT(DISTINCT a.account_type) k FROM p JOIN accounts a USING (account_id) GROUP BY 1)
SELECT COUNT(*)::BIGINT AS customers, AVG(k::DOUBLE) AS cross_sell_index FROM c
