WITH l AS (SELECT SUM(principal_amount::DOUBLE * interest_rate::DOUBLE / 100) ii, COUNT(*) al FROM loans WHERE status = 'Active'),
a AS (SELECT AVG(balance::DOUBLE) ea, COUNT(*) aa FROM accounts WHERE status = 'Active')
SELECT ii AS interest_income, al::BIGINT AS active_loans, ea AS avg_earning_assets, aa::BIGINT AS active_accounts,
       CASE WHEN ea <> 0 THEN ii / ea END AS margin_ratio FROM l, a
