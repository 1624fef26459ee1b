SELECT status, count(*) AS transaction_count
FROM purchases
GROUP BY status
ORDER BY transaction_count DESC, status ASC NULLS LAST
