SELECT loan_id, list_filter([
    CASE WHEN principal_amount <= 0 THEN 'non_positive_principal' END,
    CASE WHEN NOT (interest_rate BETWEEN 0.01 AND 99.99) THEN 'bad_rate' END,
    CASE WHEN term_months <= 0 THEN 'non_positive_term' END,
    CASE WHEN status NOT IN ('Active', 'Paid', 'Defaulted') THEN 'bad_status' END], lambda x: x IS NOT NULL) AS failed_rules,
  len(failed_rules) > 0 AS quarantined
FROM loans
