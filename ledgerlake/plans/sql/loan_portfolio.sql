SELECT loan_id, loan_type, principal_amount, interest_rate, term_months, status, start_date,
  CASE WHEN status = 'Paid' THEN 0
       WHEN status = 'Defaulted' OR (status = 'Active' AND start_date + to_months(term_months) < DATE '2027-01-01') THEN principal_amount
       WHEN term_months <= 0 THEN principal_amount
       ELSE ((principal_amount * 100)::HUGEINT * GREATEST(0, term_months - ((2027 - year(start_date)) * 12 + 1 - month(start_date))) * 2 + term_months) // (2 * term_months) / 100.0 END::DECIMAL(18,2) AS outstanding_balance,
  COALESCE(status = 'Active' AND start_date + to_months(term_months) < DATE '2027-01-01', FALSE) AS is_delinquent,
  COALESCE(status = 'Defaulted', FALSE) AS is_defaulted, b.branch_name, b.state AS branch_state,
  CASE WHEN c.date_of_birth IS NULL THEN NULL WHEN 2027 - year(c.date_of_birth) < 25 THEN '18-24'
       WHEN 2027 - year(c.date_of_birth) <= 35 THEN '25-35' WHEN 2027 - year(c.date_of_birth) <= 50 THEN '36-50' ELSE '51+' END AS age_group
FROM loans l JOIN branches b USING (branch_id) JOIN customers c USING (customer_id)
