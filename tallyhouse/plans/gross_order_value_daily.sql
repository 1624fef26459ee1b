SELECT CAST(transaction_date AS DATE) AS sale_date,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue,
       CAST(coalesce(sum(shipping_cost), 0) AS DECIMAL(22,2)) AS shipping,
       CAST(coalesce(sum(tax_amount), 0) AS DECIMAL(22,2)) AS tax,
       CAST(CAST(sum(total_amount) AS DECIMAL(22,2)) + CAST(coalesce(sum(shipping_cost), 0) AS DECIMAL(22,2))
            + CAST(coalesce(sum(tax_amount), 0) AS DECIMAL(22,2)) AS DECIMAL(24,2)) AS gross_revenue
FROM ({{cleaned_rows}}) AS c
GROUP BY 1
