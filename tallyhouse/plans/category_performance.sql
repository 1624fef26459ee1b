SELECT category, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(profit_margin_pct) AS DOUBLE) / nullif(count(profit_margin_pct), 0) AS avg_profit_margin,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_transaction_value
FROM ({{enriched_rows}}) AS e
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST
