WITH c AS ({{cleaned_rows}})
SELECT c.transaction_id, c.customer_id, c.product_id, c.transaction_date, c.total_amount,
       NOT EXISTS (SELECT 1 FROM customers AS cu WHERE cu.customer_id = c.customer_id) AS missing_customer,
       NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = c.product_id) AS missing_product
FROM c
WHERE NOT EXISTS (SELECT 1 FROM customers AS cu WHERE cu.customer_id = c.customer_id)
   OR NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = c.product_id)
