-- @clean
, p AS (SELECT customer_id,
          COUNT(*) FILTER (WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-12-31') n,
          MAX(CAST(transaction_date AS DATE)) FILTER (WHERE CAST(transaction_date AS DATE) < DATE '2026-10-01') lv
        FROM ct GROUP BY 1)
SELECT c.customer_id, p.lv AS last_visit_date FROM customers c LEFT JOIN p USING (customer_id) WHERE COALESCE(p.n, 0) = 0
