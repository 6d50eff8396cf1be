WITH d AS (SELECT lower(trim(email)) k FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT *, len(failed_rules) > 0 AS quarantined FROM (SELECT customer_id, email, date_of_birth,
  list_filter([CASE WHEN date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2027-01-01' THEN 'bad_birth_date' END,
               CASE WHEN NOT regexp_matches(email, '^.+@.+\..+$', 's') THEN 'bad_email' END,
               CASE WHEN lower(trim(email)) IN (SELECT k FROM d) THEN 'duplicate_email' END], lambda x: x IS NOT NULL) AS failed_rules
FROM customers
)
