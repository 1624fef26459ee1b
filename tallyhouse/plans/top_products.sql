SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       *
FROM ({{product_performance}}) AS p
ORDER BY rank
LIMIT 10
