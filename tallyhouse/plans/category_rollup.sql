SELECT CASE grouping(category, subcategory, product_id)
         WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, subcategory, product_id, count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({{enriched_rows}}) AS e
GROUP BY ROLLUP (category, subcategory, product_id)
