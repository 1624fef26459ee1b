WITH lt AS (SELECT load_id, min(loaded_at) AS load_time FROM purchase_batches GROUP BY load_id),
pairs AS (
  SELECT DISTINCT b.load_id, b.transaction_id, lt.load_time
  FROM purchase_batches AS b JOIN lt ON b.load_id = lt.load_id
  WHERE b.transaction_id IS NOT NULL
),
first_seen AS (SELECT transaction_id, min(load_time) AS first_load FROM pairs GROUP BY transaction_id),
hist AS (SELECT DISTINCT transaction_id FROM purchases WHERE transaction_id IS NOT NULL),
ids AS (
  SELECT p.load_id,
         count(*) FILTER (WHERE h.transaction_id IS NOT NULL OR f.first_load < p.load_time) AS corrections,
         count(*) FILTER (WHERE NOT (h.transaction_id IS NOT NULL OR f.first_load < p.load_time)) AS new_ids
  FROM pairs AS p JOIN first_seen AS f ON p.transaction_id = f.transaction_id
  LEFT JOIN hist AS h ON p.transaction_id = h.transaction_id
  GROUP BY p.load_id
),
rows AS (
  SELECT load_id, count(*) AS rows_received,
         count(*) FILTER (WHERE CAST(transaction_date AS DATE) < batch_date) AS late_rows,
         CAST(coalesce(max(date_diff('day', CAST(transaction_date AS DATE), batch_date))
                       FILTER (WHERE CAST(transaction_date AS DATE) < batch_date), 0) AS INTEGER) AS max_days_late
  FROM purchase_batches GROUP BY load_id
),
dist AS (SELECT load_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM purchase_batches) AS d GROUP BY load_id)
SELECT rows.load_id, rows.rows_received, CAST(coalesce(dist.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(ids.corrections, 0) AS BIGINT) AS corrections, CAST(coalesce(ids.new_ids, 0) AS BIGINT) AS new_ids,
       rows.late_rows, rows.max_days_late
FROM rows LEFT JOIN dist ON rows.load_id = dist.load_id LEFT JOIN ids ON rows.load_id = ids.load_id
