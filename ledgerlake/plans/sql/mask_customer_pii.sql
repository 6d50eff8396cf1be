SELECT customer_id, first_name, last_name,
       CASE WHEN email IS NOT NULL THEN left(email, 1) || 'XXX@XXXX.com' END AS email,
       CASE WHEN phone IS NOT NULL THEN '+20XXXXXX' || right(phone, 4) END AS phone,
       CASE WHEN address IS NOT NULL THEN 'XXXX' END AS address, city, state
FROM customers
