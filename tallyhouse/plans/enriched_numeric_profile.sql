WITH e AS ({{enriched_rows}})
SELECT 'total_amount' AS measure, count(total_amount) AS non_null_count,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS mean,
       CAST(min(total_amount) AS DOUBLE) AS min_value, CAST(max(total_amount) AS DOUBLE) AS max_value
FROM e
UNION ALL
SELECT 'profit', count(profit), CAST(sum(profit) AS DOUBLE) / nullif(count(profit), 0),
       CAST(min(profit) AS DOUBLE), CAST(max(profit) AS DOUBLE)
FROM e
UNION ALL
SELECT 'profit_margin_pct', count(profit_margin_pct),
       CAST(sum(profit_margin_pct) AS DOUBLE) / nullif(count(profit_margin_pct), 0),
       CAST(min(profit_margin_pct) AS DOUBLE), CAST(max(profit_margin_pct) AS DOUBLE)
FROM e
