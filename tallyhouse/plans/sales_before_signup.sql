SELECT c.transaction_id, c.customer_id, c.transaction_date, cu.signup_date,
       CAST(date_diff('day', CAST(c.transaction_date AS DATE), cu.signup_date) AS INTEGER) AS days_early
FROM ({{cleaned_rows}}) AS c
JOIN ({{canonical_customers}}) AS cu ON c.customer_id = cu.customer_id
WHERE cu.signup_date > CAST(c.transaction_date AS DATE)
