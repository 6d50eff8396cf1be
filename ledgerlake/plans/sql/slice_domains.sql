-- @clean
, w AS (SELECT ct.*, c.state AS customer_state,
          CASE WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 0 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 24 THEN '18-24'
               WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 24 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 35 THEN '25-35'
               WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 35 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 50 THEN '36-50'
               WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 50 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 150 THEN '51+' END AS age_group
        FROM ct LEFT JOIN customers c USING (customer_id))
SELECT MIN(CAST(transaction_date AS DATE)) AS min_date, MAX(CAST(transaction_date AS DATE)) AS max_date, MAX(amount) AS max_amount,
       list_sort(list_distinct(list(customer_state))) AS states, list_sort(list_distinct(list(transaction_type))) AS types,
       list_sort(list_distinct(list(account_type))) AS account_types, list_sort(list_distinct(list(age_group))) AS age_groups
FROM w
