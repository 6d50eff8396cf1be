SELECT l.*, b.branch_name, b.city AS branch_city, b.state AS branch_state, (DATE '2027-01-01' - l.start_date)::INT AS loan_age_days
FROM loans l LEFT JOIN branches b USING (branch_id)
