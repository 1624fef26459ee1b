SELECT status, count(*) AS transaction_count
FROM ({{cleaned_rows}}) AS c
GROUP BY status
ORDER BY transaction_count DESC, status ASC NULLS LAST
