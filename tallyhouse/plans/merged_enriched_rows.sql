-- Cleaned sales of history plus increment loads, joined to raw customers and products.
SELECT c.*, CAST(c.transaction_date AS DATE) AS sale_date, cu.customer_segment, p.product_name, p.category,
       CAST((c.unit_price - p.cost) * c.quantity AS DECIMAL(12,2)) AS profit
FROM ({{merged_cleaned_rows}}) AS c
LEFT JOIN customers AS cu ON c.customer_id = cu.customer_id
LEFT JOIN products AS p ON c.product_id = p.product_id
