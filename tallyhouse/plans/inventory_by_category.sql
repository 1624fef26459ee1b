SELECT category, count(*) AS products,
       CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) AS units_in_stock,
       CAST(coalesce(sum(stock_quantity * cost), 0) AS DECIMAL(33,2)) AS stock_value,
       count(*) FILTER (WHERE stock_quantity = 0) AS out_of_stock,
       count(*) FILTER (WHERE stock_quantity IS NULL) AS unknown_stock
FROM ({{canonical_products}}) AS p
GROUP BY category
