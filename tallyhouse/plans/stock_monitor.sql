WITH sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({{cleaned_rows}}) AS c
  WHERE CAST(transaction_date AS DATE) >= DATE '2025-01-01' - INTERVAL 30 DAY
    AND CAST(transaction_date AS DATE) < DATE '2025-01-01'
  GROUP BY product_id
),
m AS (
  SELECT p.product_id, p.stock_quantity, CAST(p.stock_quantity * p.cost AS DECIMAL(23,2)) AS stock_value,
         CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold_30d
  FROM ({{canonical_products}}) AS p LEFT JOIN sold ON p.product_id = sold.product_id
),
d AS (
  SELECT *, CASE WHEN units_sold_30d > 0
                 THEN CAST(stock_quantity AS DOUBLE) / (CAST(units_sold_30d AS DOUBLE) / 30.0) END AS days_of_cover
  FROM m
)
SELECT product_id, stock_quantity, stock_value, units_sold_30d, days_of_cover,
       CASE WHEN stock_quantity IS NULL THEN NULL WHEN stock_quantity = 0 THEN 'out'
            WHEN days_of_cover < 14 THEN 'low' ELSE 'ok' END AS stock_state
FROM d
