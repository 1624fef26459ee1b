SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM ({{batch_cleaned_rows}}) AS c
GROUP BY 1
