-- @clean
, mx AS (SELECT MAX(transaction_date) t FROM ct),
p AS (SELECT customer_id, floor((epoch_us((SELECT t FROM mx)) - epoch_us(MAX(transaction_date))) / 86400000000.0)::INT AS recency,
        COUNT(*) AS frequency, SUM(amount) AS monetary FROM ct GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS fr FROM p),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) er, quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) em,
             quantile_cont(fr, [0.2, 0.4, 0.6, 0.8]) ef FROM r),
s AS (SELECT r.*, 6 - (1 + len(list_filter(er, lambda x: x < recency))) AS rs,
             1 + len(list_filter(ef, lambda x: x < fr)) AS fs, 1 + len(list_filter(em, lambda x: x < monetary::DOUBLE)) AS ms FROM r, e)
SELECT customer_id, recency, frequency::BIGINT AS frequency, monetary::DECIMAL(28,2) AS monetary, rs::INT AS r_score, fs::INT AS f_score, ms::INT AS m_score,
  CASE WHEN rs = 5 AND fs >= 4 AND ms >= 4 THEN 'Champions' WHEN rs >= 4 AND fs >= 3 AND ms >= 3 THEN 'Loyal'
       WHEN rs >= 4 AND fs <= 2 THEN 'New / Promising' WHEN rs <= 2 AND fs >= 4 AND ms >= 4 THEN 'At Risk — High Value'
       WHEN rs = 1 AND fs = 1 THEN 'Hibernating' ELSE 'Need Attention' END AS segment
FROM s
