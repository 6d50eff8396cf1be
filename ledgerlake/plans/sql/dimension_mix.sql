-- @clean
, w AS (SELECT ct.*, c.state AS customer_state,
          CASE WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 0 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 24 THEN '18-24'
               WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 24 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 35 THEN '25-35'
               WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 35 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 50 THEN '36-50'
               WHEN floor((DATE '2027-01-01' - c.date_of_birth) / 365) >= 50 AND floor((DATE '2027-01-01' - c.date_of_birth) / 365) < 150 THEN '51+' END AS age_group
        FROM ct LEFT JOIN customers c USING (customer_id)),
u AS (SELECT 'transaction_type' d, transaction_type v, amount FROM w UNION ALL SELECT 'customer_state', customer_state, amount FROM w
      UNION ALL SELECT 'age_group', age_group, amount FROM w UNION ALL SELECT 'account_type', account_type, amount FROM w),
g AS (SELECT d, v, SUM(amount) tv, COUNT(*) n FROM u GROUP BY 1, 2),
ages AS (SELECT 'age_group' d, unnest(['18-24', '25-35', '36-50', '51+']) v)
SELECT d AS dimension, v AS value, tv::DECIMAL(28,2) AS total_volume, n::BIGINT AS transaction_count FROM g
UNION ALL SELECT d, v, 0, 0 FROM ages WHERE (d, v) NOT IN (SELECT (d, v) FROM g WHERE d = 'age_group' AND v IS NOT NULL)
