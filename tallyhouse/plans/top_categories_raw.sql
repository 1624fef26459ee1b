WITH counts AS (
  SELECT p.category, count(*) AS transaction_count
  FROM purchases AS t JOIN products AS p ON t.product_id = p.product_id
  GROUP BY p.category
)
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, transaction_count
FROM counts
ORDER BY rank
LIMIT 5
