SELECT country, count(DISTINCT customer_id) AS buyers, count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM ({{enriched_rows}}) AS e
GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS LAST
