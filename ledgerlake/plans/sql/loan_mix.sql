SELECT 'loan_type' AS grouping, loan_type AS value, COUNT(*)::BIGINT AS loans, SUM(principal_amount)::DECIMAL(28,2) AS total_principal FROM loans GROUP BY loan_type
UNION ALL
SELECT 'status', status, COUNT(*)::BIGINT, SUM(principal_amount)::DECIMAL(28,2) FROM loans GROUP BY status
