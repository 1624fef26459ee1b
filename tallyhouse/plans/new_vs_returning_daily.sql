WITH d AS (SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS sale_date FROM ({{cleaned_rows}}) AS c),
f AS (SELECT customer_id, min(sale_date) AS first_day FROM d GROUP BY customer_id)
SELECT d.sale_date, count(*) AS customers,
       count(*) FILTER (WHERE d.sale_date = f.first_day) AS new_customers,
       count(*) - count(*) FILTER (WHERE d.sale_date = f.first_day) AS returning_customers
FROM d JOIN f ON d.customer_id = f.customer_id
GROUP BY d.sale_date
