-- Row counts of the six tables one daily run writes.
WITH e AS ({{enriched_rows}})
SELECT 'cleaned' AS table_name, (SELECT count(*) FROM ({{cleaned_rows}}) AS c) AS row_count
UNION ALL SELECT 'enriched', (SELECT count(*) FROM e)
UNION ALL SELECT 'daily_sales', (SELECT count(DISTINCT CAST(transaction_date AS DATE)) FROM e)
UNION ALL SELECT 'category_perf', (SELECT count(*) FROM (SELECT DISTINCT category FROM e) AS g)
UNION ALL SELECT 'customer_ltv', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_segment FROM e) AS g)
UNION ALL SELECT 'product_perf', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category FROM e) AS g)
