SELECT 'customers' AS table_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count FROM customers
UNION ALL SELECT 'products', count(*), CAST(10 AS INTEGER) FROM products
UNION ALL SELECT 'purchases', count(*), CAST(12 AS INTEGER) FROM purchases
UNION ALL SELECT 'cleaned', count(*), CAST(13 AS INTEGER) FROM ({{cleaned_rows}}) AS c
UNION ALL SELECT 'enriched', count(*), CAST(29 AS INTEGER) FROM ({{enriched_rows}}) AS e
