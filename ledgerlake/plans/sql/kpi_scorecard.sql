-- @clean
, npl AS (SELECT CASE WHEN SUM(principal_amount) <> 0 THEN 100.0 * COALESCE(SUM(principal_amount) FILTER (WHERE status = 'Defaulted'), 0)::DOUBLE / SUM(principal_amount)::DOUBLE END v FROM loans),
n AS (SELECT b.branch_name, SUM(amount) v FROM ct JOIN branches b USING (branch_id) GROUP BY 1),
t AS (SELECT SUM(amount) tv FROM ct),
r AS (SELECT row_number() OVER (ORDER BY v DESC, branch_name) pos, 100.0 * v::DOUBLE / (SELECT tv FROM t)::DOUBLE AS share FROM n),
conc AS (SELECT SUM(share) v FROM r WHERE pos <= 5),
wk AS (SELECT 100 * ROUND(CASE WHEN SUM(amount) <> 0 THEN COALESCE(SUM(amount) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)), 0)::DOUBLE / SUM(amount)::DOUBLE END, 4) v FROM ct),
last AS (SELECT customer_id, DATE '2027-01-01' - MAX(CAST(transaction_date AS DATE)) d FROM ct GROUP BY 1),
churn AS (SELECT 100.0 * COUNT(*) FILTER (WHERE d >= 90) / COUNT(*) v FROM last),
p AS (SELECT customer_id, COUNT(*) n, COUNT(*) FILTER (WHERE amount BETWEEN 9000 AND 9999) near, COUNT(DISTINCT branch_id) nb, MAX(amount::DOUBLE) mx,
        AVG(amount::DOUBLE) mean, COALESCE(STDDEV_SAMP(amount::DOUBLE), 0) sd, COUNT(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) wk FROM ct GROUP BY 1),
fr AS (SELECT AVG(ROUND(GREATEST(0, LEAST(100, (CASE WHEN near >= 5 THEN 30 WHEN near >= 2 THEN 15 ELSE 0 END) + (CASE WHEN mx > mean + 4 * sd THEN 25 ELSE 0 END)
         + LEAST(4 * nb, 20) + (CASE WHEN wk::DOUBLE / n > 0.5 THEN 15 ELSE 0 END) + LEAST(0.05 * n, 10))), 2)::DECIMAL(6,2)::DOUBLE) v FROM p),
s AS (SELECT COUNT(*) n, COUNT(transaction_id) + COUNT(account_id) + COUNT(transaction_type) + COUNT(amount) + COUNT(transaction_date) + COUNT(description) + COUNT(related_account_id) filled,
        COUNT(DISTINCT transaction_id) d, COUNT(*) FILTER (WHERE NOT (amount BETWEEN 0.01 AND 1000000000)) bad,
        COUNT(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts)) orphan FROM silver),
c AS (SELECT *, CASE WHEN n = 0 THEN 0 ELSE 100.0 * filled / (n * 7) END comp, CASE WHEN n = 0 THEN 100 ELSE 100.0 * d / n END uniq,
        GREATEST(0, 100.0 * (1 - bad / GREATEST(n, 1))) val, GREATEST(0, 100.0 * (1 - orphan / GREATEST(n, 1))) integ,
        (n - d > 0)::INT + (orphan > 0)::INT crit FROM s),
dq AS (SELECT ROUND(CASE WHEN crit > 0 THEN LEAST(0.4 * comp + 0.2 * uniq + 0.3 * val + 0.1 * integ, 80) ELSE 0.4 * comp + 0.2 * uniq + 0.3 * val + 0.1 * integ END, 2) v FROM c),
k AS (SELECT 'npl_ratio' kpi, v FROM npl UNION ALL SELECT 'branch_concentration', v FROM conc UNION ALL SELECT 'weekend_share', v FROM wk
      UNION ALL SELECT 'churn_90d', v FROM churn UNION ALL SELECT 'fraud_risk', v FROM fr UNION ALL SELECT 'dq_score', v FROM dq)
SELECT kpi, v::DOUBLE AS value,
  CASE WHEN v IS NULL THEN NULL
       WHEN kpi = 'npl_ratio' THEN CASE WHEN v <= 2 THEN 'green' WHEN v <= 5 THEN 'amber' ELSE 'red' END
       WHEN kpi = 'branch_concentration' THEN CASE WHEN v <= 20 THEN 'green' WHEN v <= 35 THEN 'amber' ELSE 'red' END
       WHEN kpi = 'weekend_share' THEN CASE WHEN v < 15 THEN NULL WHEN v <= 35 THEN 'green' WHEN v <= 45 THEN 'amber' ELSE 'red' END
       WHEN kpi = 'churn_90d' THEN CASE WHEN v < 10 THEN 'green' WHEN v <= 20 THEN 'amber' ELSE 'red' END
       WHEN kpi = 'fraud_risk' THEN CASE WHEN v < 30 THEN 'green' WHEN v < 60 THEN 'amber' ELSE 'red' END
       ELSE CASE WHEN v >= 99 THEN 'green' WHEN v >= 95 THEN 'amber' ELSE 'red' END END AS status
FROM k
