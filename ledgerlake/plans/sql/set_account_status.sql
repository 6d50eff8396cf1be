WITH r AS (SELECT DISTINCT request_id, action, account_id, requested_at FROM account_requests
           WHERE action IN ('Suspend', 'Close', 'Reactivate') AND account_id IN (SELECT account_id FROM accounts)),
l AS (SELECT account_id, arg_max(action, (requested_at, request_id)) a FROM r GROUP BY 1)
SELECT a.account_id, a.status AS old_status,
       COALESCE(CASE l.a WHEN 'Suspend' THEN 'Suspended' WHEN 'Close' THEN 'Closed' WHEN 'Reactivate' THEN 'Active' END, a.status) AS new_status,
       COALESCE(CASE l.a WHEN 'Suspend' THEN 'Suspended' WHEN 'Close' THEN 'Closed' WHEN 'Reactivate' THEN 'Active' END, a.status) IS DISTINCT FROM a.status AS changed
FROM accounts a LEFT JOIN l USING (account_id)
