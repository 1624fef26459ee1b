SELECT sale_date AS transaction_date, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM ({{merged_enriched_rows}}) AS e
GROUP BY sale_date
ORDER BY sale_date
