SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       count(*) AS transaction_count,
       count(DISTINCT customer_id) AS distinct_customers
FROM ({{enriched_rows}}) AS e
