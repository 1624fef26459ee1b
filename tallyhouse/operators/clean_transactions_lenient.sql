SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, discount_pct,
       payment_method, upper(trim(status, ' ')) AS status, transaction_date, shipping_cost, tax_amount
FROM ({{survivor_rows}}) AS s
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND unit_price > 0 AND quantity > 0
