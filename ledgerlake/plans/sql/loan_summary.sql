SELECT COALESCE(SUM(principal_amount), 0)::DECIMAL(28,2) AS total_principal, ROUND(AVG(interest_rate::DOUBLE), 2) AS mean_rate,
       COUNT(*) FILTER (WHERE status = 'Active')::BIGINT AS active_loans, COUNT(*) FILTER (WHERE status = 'Paid')::BIGINT AS paid_loans,
       COUNT(*) FILTER (WHERE status = 'Defaulted')::BIGINT AS defaulted_loans,
       ROUND(100.0 * COUNT(*) FILTER (WHERE status = 'Defaulted') / COUNT(*), 2) AS default_pct
FROM loans
