SELECT discount_pct, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(profit_margin_pct) AS DOUBLE) / nullif(count(profit_margin_pct), 0) AS avg_profit_margin
FROM ({{enriched_rows}}) AS e
GROUP BY discount_pct
ORDER BY discount_pct ASC NULLS LAST
