SELECT year(start_date)::INT AS start_year, status, COUNT(*)::BIGINT AS loans, SUM(principal_amount)::DECIMAL(28,2) AS total_principal FROM loans GROUP BY 1, 2
