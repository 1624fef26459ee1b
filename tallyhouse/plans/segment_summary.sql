SELECT customer_segment, count(DISTINCT customer_id) AS buyers, count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(CAST(sum(total_amount) AS DECIMAL(22,2)) AS DOUBLE) / nullif(CAST(count(DISTINCT customer_id) AS DOUBLE), 0) AS revenue_per_buyer
FROM ({{enriched_rows}}) AS e
GROUP BY customer_segment
