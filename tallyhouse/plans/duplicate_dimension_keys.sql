SELECT 'customers' AS table_name, customer_id AS key_value, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM (SELECT customer_id, first_name, last_name, email, phone, signup_date, country, city, state, zip_code, customer_segment, count(*) AS n
      FROM customers GROUP BY ALL) AS v
GROUP BY customer_id HAVING sum(n) > 1
UNION ALL
SELECT 'products', product_id, CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT product_id, product_name, category, subcategory, price, cost, stock_quantity, supplier_id, weight_kg, created_date, count(*) AS n
      FROM products GROUP BY ALL) AS v
GROUP BY product_id HAVING sum(n) > 1
