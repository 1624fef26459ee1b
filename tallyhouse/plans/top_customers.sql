SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id ASC NULLS LAST, customer_segment ASC NULLS LAST) AS INTEGER) AS rank,
       *
FROM ({{customer_lifetime_value}}) AS c
ORDER BY rank
LIMIT 10
