SELECT category, count(*) AS transactions,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'PENDING') AS pending,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE status = 'REFUNDED') AS refunded,
       count(*) - count(*) FILTER (WHERE status IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED')) AS other,
       CAST(count(*) FILTER (WHERE status = 'REFUNDED') AS DOUBLE) / count(*) AS refund_rate,
       CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS DOUBLE) / count(*) AS cancel_rate
FROM ({{enriched_rows}}) AS e
GROUP BY category
