SELECT transaction_id,
       CASE WHEN coalesce(CAST(unit_price AS DOUBLE) = CAST(total_amount AS DOUBLE) / nullif(CAST(quantity AS DOUBLE), 0), false)
            THEN 'VALID' ELSE 'CHECK_NEEDED' END AS data_quality
FROM ({{cleaned_rows}}) AS c
