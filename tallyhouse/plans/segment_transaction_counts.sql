SELECT customer_segment, count(*) AS transaction_count
FROM ({{enriched_rows}}) AS e
GROUP BY customer_segment
ORDER BY transaction_count DESC, customer_segment ASC NULLS LAST
