WITH m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, category,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM ({{enriched_rows}}) AS e GROUP BY 1, 2
)
SELECT cur.month, cur.category, cur.revenue, prev.revenue AS prev_revenue,
       CAST(cur.revenue - prev.revenue AS DOUBLE) * 100.0 / nullif(CAST(prev.revenue AS DOUBLE), 0) AS growth_pct
FROM m AS cur
LEFT JOIN m AS prev
  ON prev.category IS NOT DISTINCT FROM cur.category
 AND prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
