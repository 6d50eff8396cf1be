-- @clean
, days AS (SELECT customer_id, CAST(transaction_date AS DATE) AS day FROM ct WHERE amount BETWEEN 9000 AND 9999 GROUP BY 1, 2 HAVING COUNT(*) >= 3),
dep AS (SELECT account_id, transaction_date AS sent, transaction_id FROM ct JOIN days ON days.customer_id = ct.customer_id AND day = CAST(transaction_date AS DATE)
        WHERE amount BETWEEN 9000 AND 9999 AND transaction_type = 'Deposit'),
link AS (SELECT account_id AS source, related_account_id AS target, transaction_date AS sent, transaction_id FROM ct
         WHERE transaction_type = 'Transfer' AND amount > 0 AND related_account_id <> account_id AND related_account_id IN (SELECT account_id FROM accounts)),
visit AS (WITH RECURSIVE v(account_id, sent) AS (
            SELECT account_id, sent FROM dep UNION SELECT target, link.sent FROM v JOIN link ON link.source = v.account_id AND link.sent > v.sent)
          SELECT account_id, MIN(sent) AS sent FROM v GROUP BY 1),
via AS (SELECT v.account_id, v.sent, arg_min(c.transaction_id, (c.kind, c.transaction_id)) AS transaction_id, arg_min(c.source, (c.kind, c.transaction_id)) AS source
        FROM visit v JOIN (SELECT 0 AS kind, account_id, sent, transaction_id, -1 AS source FROM dep
                           UNION ALL SELECT 1, target, link.sent, transaction_id, source FROM link JOIN visit s ON s.account_id = link.source AND s.sent < link.sent) c
          ON c.account_id = v.account_id AND c.sent = v.sent GROUP BY 1, 2),
hop AS (WITH RECURSIVE h(account_id, hops) AS (
          SELECT account_id, 0 FROM via WHERE source = -1 UNION ALL SELECT via.account_id, hops + 1 FROM h JOIN via ON via.source = h.account_id)
        SELECT * FROM h)
SELECT via.account_id, sent AS reached_at, transaction_id AS via_transaction_id, hops FROM via JOIN hop USING (account_id)
