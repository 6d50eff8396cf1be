-- @clean
, p AS (SELECT customer_id, (DATE '2027-01-01' - MAX(CAST(transaction_date AS DATE)))::INT AS recency, COUNT(*) AS frequency, SUM(amount) AS monetary FROM ct GROUP BY 1),
t AS (SELECT *, 6 - NTILE(5) OVER (ORDER BY recency, customer_id) r, 6 - NTILE(5) OVER (ORDER BY frequency DESC, customer_id) f,
             6 - NTILE(5) OVER (ORDER BY monetary DESC, customer_id) mm FROM p)
SELECT customer_id, recency, frequency::BIGINT AS frequency, monetary::DECIMAL(28,2) AS monetary, ROUND(monetary::DOUBLE / frequency, 2) AS avg_ticket,
       r::INT AS r_score, f::INT AS f_score, mm::INT AS m_score, r::VARCHAR || f::VARCHAR || mm::VARCHAR AS rfm_code,
       CASE WHEN r = 5 AND f >= 4 AND mm >= 4 THEN 'Champions'
            WHEN r >= 4 AND f >= 3 AND mm >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New / Promising'
            WHEN r = 3 AND f >= 3 THEN 'Potential Loyalist'
            WHEN r <= 2 AND f >= 4 AND mm >= 4 THEN 'At Risk — High Value'
            WHEN r = 1 AND f = 1 THEN 'Lost / Hibernating'
            ELSE 'Need Attention' END AS segment
FROM t
