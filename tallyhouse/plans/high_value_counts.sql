SELECT is_high_value, count(*) AS transaction_count
FROM ({{enriched_rows}}) AS e
GROUP BY is_high_value
ORDER BY transaction_count DESC, is_high_value ASC NULLS LAST
