WITH s AS ({{survivor_rows}}),
counts AS (
  SELECT (SELECT count(*) FROM purchases) AS initial_records,
         count(*) AS groups,
         count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL) AS nulls_removed,
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                          AND NOT coalesce(unit_price > 0 AND quantity > 0 AND total_amount >= 0, false)) AS invalid_removed
  FROM s
)
SELECT CAST(initial_records AS BIGINT) AS initial_records,
       CAST(initial_records - groups AS BIGINT) AS duplicates_removed,
       CAST(nulls_removed AS BIGINT) AS nulls_removed,
       CAST(invalid_removed AS BIGINT) AS invalid_removed,
       CAST(groups - nulls_removed - invalid_removed AS BIGINT) AS final_records,
       CAST(round(CAST(groups - nulls_removed - invalid_removed AS DECIMAL(38,10)) * 100 / nullif(initial_records, 0), 1) AS DOUBLE) AS retained_pct
FROM counts
