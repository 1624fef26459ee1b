WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
             quantity ASC NULLS LAST, unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
             discount_pct ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST,
             shipping_cost ASC NULLS LAST, tax_amount ASC NULLS LAST) AS _rn
  FROM purchases
)
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, discount_pct,
       payment_method, status, transaction_date, shipping_cost, tax_amount,
       CASE WHEN _rn > 1 THEN 'duplicate'
            WHEN transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'null_key'
            ELSE 'invalid_amount' END AS reason
FROM ranked
WHERE _rn > 1
   OR transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL
   OR NOT coalesce(unit_price > 0 AND quantity > 0 AND total_amount >= 0, false)
