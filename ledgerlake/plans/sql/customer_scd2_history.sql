WITH upd AS (SELECT DISTINCT * FROM customer_updates),
known AS (SELECT u.* FROM upd u JOIN customers c USING (customer_id) WHERE u.changed_on > c.join_date),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, changed_on
             ORDER BY batch_no DESC, city DESC NULLS LAST, state DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST) AS rn
           FROM known),
steps AS (SELECT customer_id, join_date AS d, first_name, last_name, city, state, TRUE AS base FROM customers
          UNION ALL
          SELECT customer_id, changed_on, first_name, last_name, city, state, FALSE FROM ranked WHERE rn = 1),
filled AS (SELECT customer_id, d, base,
             last_value(first_name IGNORE NULLS) OVER w AS first_name, last_value(last_name IGNORE NULLS) OVER w AS last_name,
             last_value(city IGNORE NULLS) OVER w AS city, last_value(state IGNORE NULLS) OVER w AS state
           FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
marked AS (SELECT *, base OR NOT (
             first_name IS NOT DISTINCT FROM lag(first_name) OVER p AND last_name IS NOT DISTINCT FROM lag(last_name) OVER p
             AND city IS NOT DISTINCT FROM lag(city) OVER p AND state IS NOT DISTINCT FROM lag(state) OVER p) AS keep
           FROM filled WINDOW p AS (PARTITION BY customer_id ORDER BY d)),
v AS (SELECT * FROM marked WHERE keep)
SELECT customer_id, row_number() OVER p::INT AS version, first_name, last_name, city, state, d AS effective_date,
       (lead(d) OVER p - 1)::DATE AS expiration_date, lead(d) OVER p IS NULL AS is_current
FROM v WINDOW p AS (PARTITION BY customer_id ORDER BY d)
