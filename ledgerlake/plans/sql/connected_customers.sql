WITH RECURSIVE email AS (
  SELECT customer_id, lower(trim(email)) AS e FROM customers WHERE regexp_matches(trim(email), '^[^@]+@.+\..+$')),
node AS (
  SELECT DISTINCT o.customer_id, 'account ' || o.account_id AS shared FROM account_owners o
  WHERE o.account_id IN (SELECT account_id FROM accounts) AND o.customer_id IN (SELECT customer_id FROM customers)
  UNION SELECT customer_id, 'email ' || e FROM email),
link AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM node a JOIN node b USING (shared)),
reach AS (SELECT customer_id AS a, customer_id AS b FROM customers UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
grp AS (SELECT a AS customer_id, MIN(b) AS group_id FROM reach GROUP BY a),
owed AS (SELECT g.group_id, SUM(l.principal_amount) AS principal FROM grp g JOIN loans l USING (customer_id) WHERE l.status = 'Active' GROUP BY 1),
size AS (SELECT group_id, COUNT(*) AS n FROM grp GROUP BY 1)
SELECT g.customer_id, g.group_id, s.n::BIGINT AS group_size, COALESCE(o.principal, 0)::DECIMAL(28,2) AS group_principal
FROM grp g JOIN size s USING (group_id) LEFT JOIN owed o USING (group_id)
