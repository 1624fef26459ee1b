WITH e AS ({{enriched_rows}}),
ranked AS (
  SELECT category, total_amount,
         row_number() OVER (PARTITION BY category ORDER BY total_amount) AS pos,
         count(*) OVER (PARTITION BY category) AS n
  FROM e WHERE total_amount IS NOT NULL
),
pct AS (
  SELECT category, max(n) AS n,
         min(total_amount) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS p50,
         min(total_amount) FILTER (WHERE pos = CAST(ceil(n * 0.9) AS BIGINT)) AS p90,
         min(total_amount) FILTER (WHERE pos = CAST(ceil(n * 0.99) AS BIGINT)) AS p99
  FROM ranked GROUP BY category
),
cats AS (SELECT DISTINCT category FROM e)
SELECT cats.category, CAST(coalesce(pct.n, 0) AS BIGINT) AS transactions,
       CAST(pct.p50 AS DECIMAL(12,2)) AS p50, CAST(pct.p90 AS DECIMAL(12,2)) AS p90, CAST(pct.p99 AS DECIMAL(12,2)) AS p99
FROM cats LEFT JOIN pct ON cats.category IS NOT DISTINCT FROM pct.category
