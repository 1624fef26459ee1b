-- Every load is replayed: the valid current sales after it are found anew and compared with those before.
WITH loads AS (
  SELECT load_id, row_number() OVER (ORDER BY min(loaded_at), load_id) AS n FROM purchase_batches GROUP BY load_id
),
versions AS (
  SELECT 0 AS n, transaction_id, customer_id, product_id, quantity, unit_price, total_amount, discount_pct,
         payment_method, status, transaction_date, shipping_cost, tax_amount FROM purchases
  UNION ALL
  SELECT l.n, transaction_id, customer_id, product_id, quantity, unit_price, total_amount, discount_pct,
         payment_method, status, transaction_date, shipping_cost, tax_amount FROM purchase_batches JOIN loads AS l USING (load_id)
),
points AS (SELECT 0 AS after_load UNION ALL SELECT n FROM loads),
current_sales AS (
  SELECT after_load, customer_id, product_id, quantity, unit_price, total_amount, transaction_date
  FROM points JOIN versions ON n <= after_load
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY after_load, transaction_id
    ORDER BY transaction_date DESC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
             quantity ASC NULLS LAST, unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
             discount_pct ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST,
             shipping_cost ASC NULLS LAST, tax_amount ASC NULLS LAST) = 1
),
days AS (
  SELECT after_load, CAST(transaction_date AS DATE) AS sale_date, count(*) AS sales, sum(total_amount) AS revenue
  FROM current_sales
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND unit_price > 0 AND quantity > 0 AND total_amount >= 0
  GROUP BY ALL
),
compared AS (
  SELECT l.load_id, d.sale_date,
         coalesce(b.sales, 0) AS transactions_before, coalesce(a.sales, 0) AS transactions_after,
         CAST(coalesce(b.revenue, 0) AS DECIMAL(22,2)) AS revenue_before, CAST(coalesce(a.revenue, 0) AS DECIMAL(22,2)) AS revenue_after
  FROM loads AS l CROSS JOIN (SELECT DISTINCT sale_date FROM days) AS d
  LEFT JOIN days AS b ON b.after_load = l.n - 1 AND b.sale_date = d.sale_date
  LEFT JOIN days AS a ON a.after_load = l.n AND a.sale_date = d.sale_date
)
SELECT * FROM compared
WHERE transactions_before <> transactions_after OR revenue_before <> revenue_after
