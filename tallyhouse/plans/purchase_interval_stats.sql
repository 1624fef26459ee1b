WITH t AS (
  SELECT customer_id, epoch_us(transaction_date) AS us,
         epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
  FROM ({{cleaned_rows}}) AS c
)
SELECT customer_id, count(*) AS purchases,
       (max(us) - min(us)) / (count(*) - 1) / 86400000000 AS mean_gap_days,
       max(gap) / 86400000000 AS max_gap_days
FROM t
GROUP BY customer_id
HAVING count(*) >= 2
