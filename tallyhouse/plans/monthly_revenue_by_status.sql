SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS booked_revenue,
       CAST(coalesce(sum(total_amount) FILTER (status = 'COMPLETED'), 0) AS DECIMAL(22,2)) AS completed_revenue,
       CAST(coalesce(sum(total_amount) FILTER (status = 'PENDING'), 0) AS DECIMAL(22,2)) AS pending_revenue,
       CAST(coalesce(sum(total_amount) FILTER (status = 'CANCELLED'), 0) AS DECIMAL(22,2)) AS cancelled_revenue,
       CAST(coalesce(sum(total_amount) FILTER (status = 'REFUNDED'), 0) AS DECIMAL(22,2)) AS refunded_revenue,
       CAST(coalesce(sum(total_amount) FILTER (status IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED')), 0) AS DECIMAL(22,2)) AS other_revenue
FROM ({{cleaned_rows}}) AS c GROUP BY 1 ORDER BY 1
