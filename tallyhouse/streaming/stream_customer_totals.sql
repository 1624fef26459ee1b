SELECT customer_id, count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       max(transaction_date) AS last_purchase
FROM ({{batch_cleaned_rows}}) AS c
GROUP BY customer_id
