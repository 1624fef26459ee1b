WITH e AS ({{enriched_rows}})
SELECT 'daily_sales' AS table_name, count(DISTINCT CAST(transaction_date AS DATE)) AS row_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM e
UNION ALL
SELECT 'category_perf', (SELECT count(*) FROM (SELECT DISTINCT category FROM e) AS g),
       CAST(sum(total_amount) AS DECIMAL(22,2)) FROM e
UNION ALL
SELECT 'customer_ltv', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_segment FROM e) AS g),
       CAST(sum(total_amount) AS DECIMAL(22,2)) FROM e
UNION ALL
SELECT 'product_perf', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category FROM e) AS g),
       CAST(sum(total_amount) AS DECIMAL(22,2)) FROM e
