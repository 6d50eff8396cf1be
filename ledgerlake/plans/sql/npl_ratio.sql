SELECT COALESCE(SUM(principal_amount) FILTER (WHERE status = 'Defaulted'), 0)::DECIMAL(28,2) AS defaulted_principal,
       COALESCE(SUM(principal_amount), 0)::DECIMAL(28,2) AS total_principal,
       CASE WHEN SUM(principal_amount) <> 0 THEN 100.0 * COALESCE(SUM(principal_amount) FILTER (WHERE status = 'Defaulted'), 0)::DOUBLE / SUM(principal_amount)::DOUBLE END AS npl_pct
FROM loans
