-- Strictly cleaned transactions: survivor per id, key and amount rules, status, quality flag.
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, discount_pct,
       payment_method, upper(trim(status, ' ')) AS status, transaction_date, shipping_cost, tax_amount,
       CASE WHEN unit_price * quantity = total_amount THEN 'VALID' ELSE 'CHECK_NEEDED' END AS data_quality
FROM ({{survivor_rows}}) AS s
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND unit_price > 0 AND quantity > 0 AND total_amount >= 0
