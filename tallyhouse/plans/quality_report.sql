WITH cust AS (SELECT customer_id, max(signup_date) AS latest_signup FROM customers GROUP BY customer_id),
prod AS (SELECT DISTINCT product_id FROM products),
t AS (
  SELECT p.*, c.customer_id AS known_customer, c.latest_signup, d.product_id AS known_product
  FROM purchases AS p
  LEFT JOIN cust AS c ON p.customer_id = c.customer_id
  LEFT JOIN prod AS d ON p.product_id = d.product_id
),
pc AS (
  SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
         count(transaction_id) - count(DISTINCT transaction_id) AS duplicate_transaction_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND known_customer IS NULL) AS unknown_customer,
         count(*) FILTER (WHERE product_id IS NOT NULL AND known_product IS NULL) AS unknown_product,
         count(*) FILTER (WHERE NOT coalesce(unit_price > 0 AND quantity > 0 AND total_amount >= 0, false)) AS invalid_amount,
         count(*) FILTER (WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
                          AND unit_price * quantity <> total_amount) AS total_mismatch,
         count(*) FILTER (WHERE NOT coalesce(upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED'), false)) AS unknown_status,
         count(*) FILTER (WHERE latest_signup > CAST(transaction_date AS DATE)) AS sale_before_signup
  FROM t
),
cc AS (
  SELECT count(*) - count(DISTINCT customer_id) AS duplicate_customer_id,
         count(*) FILTER (WHERE NOT coalesce(customer_segment IN ('Premium', 'Standard', 'Basic'), false)) AS bad_segment
  FROM customers
),
dc AS (
  SELECT count(*) - count(DISTINCT product_id) AS duplicate_product_id,
         count(*) FILTER (WHERE cost IS NULL) AS null_cost
  FROM products
)
SELECT check_name, table_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'null_transaction_id' AS check_name, 'purchases' AS table_name, null_transaction_id AS violations FROM pc
  UNION ALL SELECT 'duplicate_transaction_id', 'purchases', duplicate_transaction_id FROM pc
  UNION ALL SELECT 'null_customer_id', 'purchases', null_customer_id FROM pc
  UNION ALL SELECT 'null_product_id', 'purchases', null_product_id FROM pc
  UNION ALL SELECT 'unknown_customer', 'purchases', unknown_customer FROM pc
  UNION ALL SELECT 'unknown_product', 'purchases', unknown_product FROM pc
  UNION ALL SELECT 'invalid_amount', 'purchases', invalid_amount FROM pc
  UNION ALL SELECT 'total_mismatch', 'purchases', total_mismatch FROM pc
  UNION ALL SELECT 'unknown_status', 'purchases', unknown_status FROM pc
  UNION ALL SELECT 'sale_before_signup', 'purchases', sale_before_signup FROM pc
  UNION ALL SELECT 'duplicate_customer_id', 'customers', duplicate_customer_id FROM cc
  UNION ALL SELECT 'bad_segment', 'customers', bad_segment FROM cc
  UNION ALL SELECT 'duplicate_product_id', 'products', duplicate_product_id FROM dc
  UNION ALL SELECT 'null_cost', 'products', null_cost FROM dc
) AS checks
