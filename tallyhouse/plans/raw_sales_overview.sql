SELECT min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       count(*) AS transaction_rows
FROM purchases
