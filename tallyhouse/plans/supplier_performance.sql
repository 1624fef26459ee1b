SELECT p.supplier_id, count(DISTINCT c.product_id) AS products_sold, count(*) AS transactions,
       CAST(sum(c.quantity) AS BIGINT) AS units,
       CAST(sum(c.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum((c.unit_price - p.cost) * c.quantity) AS DECIMAL(22,2)) AS total_profit
FROM ({{cleaned_rows}}) AS c
JOIN ({{canonical_products}}) AS p ON c.product_id = p.product_id
GROUP BY p.supplier_id
