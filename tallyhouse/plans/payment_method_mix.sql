WITH per AS (
  SELECT payment_method, count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM ({{cleaned_rows}}) AS c GROUP BY payment_method
)
SELECT payment_method, transactions, total_revenue,
       CAST(total_revenue AS DOUBLE) * 100.0 / nullif(CAST(sum(total_revenue) OVER () AS DOUBLE), 0) AS revenue_share_pct
FROM per
