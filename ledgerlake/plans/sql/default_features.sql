SELECT loan_id, principal_amount::DOUBLE AS principal, interest_rate::DOUBLE AS rate, term_months,
       COALESCE(floor((start_date - c.date_of_birth) / 365), 0)::INT AS age_at_origination, (DATE '2027-01-01' - start_date)::INT AS loan_age_days,
       COALESCE((loan_type = 'Mortgage')::INT, 0) AS ltype_mortgage, COALESCE((loan_type = 'Personal')::INT, 0) AS ltype_personal,
       COALESCE((loan_type = 'Student')::INT, 0) AS ltype_student, COALESCE((status = 'Defaulted')::INT, 0) AS label
FROM loans l LEFT JOIN customers c USING (customer_id)
