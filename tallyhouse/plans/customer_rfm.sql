WITH per AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
  FROM ({{cleaned_rows}}) AS c GROUP BY customer_id
),
r AS (
  SELECT *, count(*) OVER () AS n,
         count(*) OVER () - count(*) OVER (ORDER BY recency_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r_worse,
         rank() OVER (ORDER BY frequency) - 1 AS f_worse,
         rank() OVER (ORDER BY monetary) - 1 AS m_worse
  FROM per
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(r_worse * 5 / n) AS INTEGER) AS r_score,
       CAST(1 + floor(f_worse * 5 / n) AS INTEGER) AS f_score,
       CAST(1 + floor(m_worse * 5 / n) AS INTEGER) AS m_score
FROM r
