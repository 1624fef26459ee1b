WITH per AS (
  SELECT category, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM ({{enriched_rows}}) AS e GROUP BY category
)
SELECT category, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(total_revenue AS DOUBLE) * 100.0 / nullif(CAST(sum(total_revenue) OVER () AS DOUBLE), 0) AS revenue_share_pct
FROM per
