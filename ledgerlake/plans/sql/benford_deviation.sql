-- @clean
, lead AS (SELECT customer_id, regexp_extract(amount::VARCHAR, '[1-9]')::INT AS d FROM ct WHERE amount <> 0),
n AS (SELECT customer_id, COUNT(*) AS n FROM lead GROUP BY 1 HAVING COUNT(*) >= 30),
e AS (SELECT n.customer_id, n, d.d, n * log10(1 + 1.0 / d.d) AS expected, (SELECT COUNT(*) FROM lead l WHERE l.customer_id = n.customer_id AND l.d = d.d) AS c
      FROM n, (SELECT unnest(range(1, 10)) AS d) d)
SELECT customer_id, n AS amount_count, SUM((c - expected) * (c - expected) / expected) AS chi_square,
       arg_max(d, c - expected)::INT AS excess_digit, SUM((c - expected) * (c - expected) / expected) > 15.507 AS deviates
FROM e GROUP BY customer_id, n
