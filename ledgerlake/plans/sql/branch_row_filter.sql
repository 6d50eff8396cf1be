WITH a AS (SELECT branch_id, COUNT(*) n FROM accounts GROUP BY 1), l AS (SELECT branch_id, COUNT(*) n FROM loans GROUP BY 1),
e AS (SELECT branch_id, COUNT(*) n FROM employees GROUP BY 1)
SELECT u.user_name, u.role_name,
  CASE WHEN u.role_name IN ('Executive', 'DataEngineer') THEN (SELECT COUNT(*) FROM accounts) ELSE COALESCE(a.n, 0) END::BIGINT AS visible_accounts,
  CASE WHEN u.role_name IN ('Executive', 'DataEngineer') THEN (SELECT COUNT(*) FROM loans) ELSE COALESCE(l.n, 0) END::BIGINT AS visible_loans,
  CASE WHEN u.role_name IN ('Executive', 'DataEngineer') THEN (SELECT COUNT(*) FROM employees) ELSE COALESCE(e.n, 0) END::BIGINT AS visible_employees
FROM user_access u LEFT JOIN a ON a.branch_id = u.branch_id LEFT JOIN l ON l.branch_id = u.branch_id LEFT JOIN e ON e.branch_id = u.branch_id
