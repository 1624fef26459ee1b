WITH raw AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM purchases
  UNION ALL BY NAME
  SELECT * EXCLUDE (load_id, batch_date) FROM purchase_batches
), versions AS (
  SELECT * EXCLUDE (loaded_at), CASE WHEN bool_or(loaded_at IS NULL) THEN NULL ELSE min(loaded_at) END AS first_loaded_at
  FROM raw WHERE transaction_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (first_loaded_at), row_number() OVER w AS version_no, transaction_date AS valid_from,
       lead(transaction_date) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current, first_loaded_at
FROM versions
WINDOW w AS (PARTITION BY transaction_id ORDER BY transaction_date, customer_id DESC NULLS FIRST, product_id DESC NULLS FIRST,
  quantity DESC NULLS FIRST, unit_price DESC NULLS FIRST, total_amount DESC NULLS FIRST, discount_pct DESC NULLS FIRST,
  payment_method DESC NULLS FIRST, status DESC NULLS FIRST, shipping_cost DESC NULLS FIRST, tax_amount DESC NULLS FIRST)
