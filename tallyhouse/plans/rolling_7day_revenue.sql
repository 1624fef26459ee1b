WITH c AS ({{cleaned_rows}}),
daily AS (
  SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS transactions,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM c GROUP BY 1
),
days AS (
  SELECT CAST(d AS DATE) AS sale_date
  FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM daily) AS b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
),
full_days AS (
  SELECT days.sale_date, CAST(coalesce(daily.transactions, 0) AS BIGINT) AS transactions,
         CAST(coalesce(daily.revenue, 0) AS DECIMAL(22,2)) AS revenue
  FROM days LEFT JOIN daily ON days.sale_date = daily.sale_date
)
SELECT sale_date, transactions, revenue,
       CAST(sum(revenue) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS revenue_7d
FROM full_days
ORDER BY sale_date
