-- Least customers row per customer_id, columns compared in table order, NULLs last.
SELECT customer_id, first_name, last_name, email, phone, signup_date, country, city, state, zip_code, customer_segment
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
             signup_date ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
             zip_code ASC NULLS LAST, customer_segment ASC NULLS LAST) AS _rn
  FROM customers
) AS r WHERE _rn = 1
