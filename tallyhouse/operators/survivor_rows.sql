-- One row per transaction_id (NULL ids one group): latest time, then least other columns, NULLs last.
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, discount_pct,
       payment_method, status, transaction_date, shipping_cost, tax_amount
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
             quantity ASC NULLS LAST, unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
             discount_pct ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST,
             shipping_cost ASC NULLS LAST, tax_amount ASC NULLS LAST) AS _rn
  FROM purchases
) AS ranked
WHERE _rn = 1
