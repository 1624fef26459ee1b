SELECT category,
       CAST(coalesce(sum(total_amount) FILTER (WHERE customer_segment = 'Premium'), 0) AS DECIMAL(22,2)) AS premium_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE customer_segment = 'Standard'), 0) AS DECIMAL(22,2)) AS standard_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE customer_segment = 'Basic'), 0) AS DECIMAL(22,2)) AS basic_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE customer_segment IS NULL OR customer_segment NOT IN ('Premium', 'Standard', 'Basic')), 0) AS DECIMAL(22,2)) AS other_revenue
FROM ({{enriched_rows}}) AS e
GROUP BY category
