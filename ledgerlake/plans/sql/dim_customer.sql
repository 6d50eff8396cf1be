SELECT row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_key, customer_id, first_name, last_name,
       CASE WHEN date_of_birth IS NULL THEN NULL WHEN 2027 - year(date_of_birth) < 25 THEN '18-24'
            WHEN 2027 - year(date_of_birth) <= 35 THEN '25-35' WHEN 2027 - year(date_of_birth) <= 50 THEN '36-50' ELSE '51+' END AS age_group,
       city, state, DATE '2027-01-01' AS effective_date, NULL::DATE AS expiration_date, TRUE AS is_current
FROM customers
