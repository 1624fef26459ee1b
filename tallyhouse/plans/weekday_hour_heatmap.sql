WITH per AS (
  SELECT CAST(isodow(transaction_date) AS INTEGER) AS iso_weekday, CAST(hour(transaction_date) AS INTEGER) AS hour,
         count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM ({{cleaned_rows}}) AS c GROUP BY 1, 2
),
grid AS (
  SELECT CAST(d AS INTEGER) AS iso_weekday, CAST(h AS INTEGER) AS hour
  FROM range(1, 8) AS a(d), range(0, 24) AS b(h)
)
SELECT grid.iso_weekday, grid.hour, CAST(coalesce(per.transactions, 0) AS BIGINT) AS transactions,
       CAST(coalesce(per.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM grid LEFT JOIN per ON grid.iso_weekday = per.iso_weekday AND grid.hour = per.hour
ORDER BY 1, 2
