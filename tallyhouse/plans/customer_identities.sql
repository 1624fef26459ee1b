WITH RECURSIVE mails AS (
  SELECT DISTINCT customer_id, upper(trim(email, ' ')) AS email FROM customers WHERE trim(email, ' ') <> ''
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM mails AS a JOIN mails AS b USING (email)
), reach(a, b) AS (
  SELECT customer_id, customer_id FROM customers
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), persons AS (SELECT a AS customer_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts FROM persons
