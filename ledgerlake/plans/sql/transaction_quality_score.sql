WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, amount, account_id, transaction_type NULLS FIRST,
               description NULLS FIRST, related_account_id NULLS FIRST) AS rn
    FROM account_txns WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND account_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT COUNT(*) n,
        COUNT(transaction_id) + COUNT(account_id) + COUNT(amount) filled,
        COUNT(DISTINCT transaction_id) d,
        COUNT(*) FILTER (WHERE NOT (amount BETWEEN 0.01 AND 1000000000)) bad,
        COUNT(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts)) orphan,
        COUNT(*) FILTER (WHERE transaction_id IS NULL) nid, COUNT(*) FILTER (WHERE account_id IS NULL) nacc, COUNT(*) FILTER (WHERE amount IS NULL) namt
      FROM silver),
c AS (SELECT *, CASE WHEN n = 0 THEN 0 ELSE 100.0 * filled / (n * 3) END comp, CASE WHEN n = 0 THEN 100 ELSE 100.0 * d / n END uniq,
        GREATEST(0, 100.0 * (1 - bad / GREATEST(n, 1))) val, GREATEST(0, 100.0 * (1 - orphan / GREATEST(n, 1))) integ,
        (nid > 0)::INT + (nacc > 0)::INT + (namt > 0)::INT + (n - d - (nid > 0)::INT > 0)::INT + (orphan > 0)::INT crit FROM s)
SELECT n::BIGINT AS row_count, ROUND(comp, 2) AS completeness, ROUND(uniq, 2) AS uniqueness, ROUND(val, 2) AS validity, ROUND(integ, 2) AS integrity,
       ROUND(CASE WHEN crit > 0 THEN LEAST(0.4 * comp + 0.2 * uniq + 0.3 * val + 0.1 * integ, 80) ELSE 0.4 * comp + 0.2 * uniq + 0.3 * val + 0.1 * integ END, 2) AS score,
       crit::BIGINT AS critical_issues,
       ROUND(CASE WHEN crit > 0 THEN LEAST(0.4 * comp + 0.2 * uniq + 0.3 * val + 0.1 * integ, 80) ELSE 0.4 * comp + 0.2 * uniq + 0.3 * val + 0.1 * integ END, 2) >= 95 AS passed
FROM c
