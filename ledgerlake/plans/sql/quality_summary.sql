WITH s AS (SELECT COUNT(*) n,
  (100.0 * COUNT(transaction_id) / COUNT(*) + 100.0 * COUNT(account_id) / COUNT(*) + 100.0 * COUNT(transaction_type) / COUNT(*)
   + 100.0 * COUNT(amount) / COUNT(*) + 100.0 * COUNT(transaction_date) / COUNT(*) + 100.0 * COUNT(description) / COUNT(*)
   + 100.0 * COUNT(related_account_id) / COUNT(*)) / 7 mc,
  100.0 * COUNT(DISTINCT transaction_id) / COUNT(*) iu,
  100.0 * COUNT(*) FILTER (WHERE amount > 0) / COUNT(*) pp FROM account_txns)
SELECT ROUND(mc, 2) AS mean_completeness, ROUND(iu, 2) AS id_uniqueness, ROUND(pp, 2) AS positive_amount_pct,
       ROUND(0.5 * mc + 0.25 * iu + 0.25 * pp, 2) AS quality_index FROM s
