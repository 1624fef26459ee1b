WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM landing_lines
),
k AS (
  SELECT file_name, line_no, l,
         regexp_full_match(l, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){11}') AS split_ok,
         list_transform(regexp_extract_all(',' || l, ',((?:"(?:[^"]|"")*"|[^,"]*))', 1),
                        lambda f: CASE WHEN f = '' THEN NULL
                                  WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"')
                                  ELSE f END) AS f
  FROM c
  WHERE l <> '' AND l <> 'transaction_id,customer_id,product_id,quantity,unit_price,total_amount,discount_pct,payment_method,status,transaction_date,shipping_cost,tax_amount'
),
t AS (
  SELECT file_name, line_no, l, split_ok,
         f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[5] AS DECIMAL(12,2)) END AS unit_price,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[6] AS DECIMAL(12,2)) END AS total_amount,
         CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[7] AS DECIMAL(4,2)) END AS discount_pct,
         f[8] AS payment_method, f[9] AS status,
         CASE WHEN regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(f[10] AS TIMESTAMP) END AS transaction_date,
         CASE WHEN regexp_full_match(f[11], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[11] AS DECIMAL(12,2)) END AS shipping_cost,
         CASE WHEN regexp_full_match(f[12], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[12] AS DECIMAL(12,2)) END AS tax_amount,
         f
  FROM k
),
g AS (
  SELECT *, split_ok
            AND (f[4] IS NULL OR quantity IS NOT NULL) AND (f[5] IS NULL OR unit_price IS NOT NULL)
            AND (f[6] IS NULL OR total_amount IS NOT NULL) AND (f[7] IS NULL OR discount_pct IS NOT NULL)
            AND (f[10] IS NULL OR transaction_date IS NOT NULL) AND (f[11] IS NULL OR shipping_cost IS NOT NULL)
            AND (f[12] IS NULL OR tax_amount IS NOT NULL) AS good
  FROM t
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN good THEN transaction_id END AS transaction_id,
       CASE WHEN good THEN customer_id END AS customer_id,
       CASE WHEN good THEN product_id END AS product_id,
       CASE WHEN good THEN quantity END AS quantity,
       CASE WHEN good THEN unit_price END AS unit_price,
       CASE WHEN good THEN total_amount END AS total_amount,
       CASE WHEN good THEN discount_pct END AS discount_pct,
       CASE WHEN good THEN payment_method END AS payment_method,
       CASE WHEN good THEN status END AS status,
       CASE WHEN good THEN transaction_date END AS transaction_date,
       CASE WHEN good THEN shipping_cost END AS shipping_cost,
       CASE WHEN good THEN tax_amount END AS tax_amount,
       CASE WHEN NOT good THEN l END AS raw_line
FROM g
