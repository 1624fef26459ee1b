SELECT load_id, count(*) AS rows_received,
       count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                        AND NOT coalesce(unit_price > 0 AND quantity > 0 AND total_amount >= 0, false)) AS invalid_amount_rows
FROM purchase_batches
GROUP BY load_id
