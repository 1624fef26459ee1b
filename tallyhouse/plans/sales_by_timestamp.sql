SELECT transaction_date, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       count(customer_id) AS unique_customers
FROM ({{enriched_rows}}) AS e
GROUP BY transaction_date
ORDER BY transaction_date ASC NULLS LAST
