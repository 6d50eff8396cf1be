SELECT COUNT(*) FILTER (WHERE status = 'Active')::BIGINT AS active_loans,
       COUNT(*) FILTER (WHERE status = 'Active' AND start_date + to_months(term_months) < DATE '2027-01-01')::BIGINT AS delinquent_loans,
       CASE WHEN COUNT(*) FILTER (WHERE status = 'Active') > 0 THEN 100.0 * COUNT(*) FILTER (WHERE status = 'Active' AND start_date + to_months(term_months) < DATE '2027-01-01') / COUNT(*) FILTER (WHERE status = 'Active') END AS delinquency_pct
FROM loans
