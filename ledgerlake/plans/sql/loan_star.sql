SELECT loan_id, customer_id, branch_id, strftime(start_date, '%Y%m%d')::INT AS start_date_key, principal_amount,
  CASE WHEN status = 'Paid' THEN 0
       WHEN status = 'Defaulted' OR (status = 'Active' AND start_date + to_months(term_months) < DATE '2027-01-01') THEN principal_amount
       WHEN term_months <= 0 THEN principal_amount
       ELSE ((principal_amount * 100)::HUGEINT * GREATEST(0, term_months - ((2027 - year(start_date)) * 12 + 1 - month(start_date))) * 2 + term_months) // (2 * term_months) / 100.0 END::DECIMAL(18,2) AS outstanding_balance,
  (DATE '2027-01-01' - start_date)::INT AS days_since_start,
  COALESCE(status = 'Active' AND start_date + to_months(term_months) < DATE '2027-01-01', FALSE) AS is_delinquent,
  COALESCE(status = 'Defaulted', FALSE) AS is_defaulted
FROM loans
