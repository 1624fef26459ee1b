-- Cleaned transactions left-joined to raw customers and products, with derived columns.
SELECT c.transaction_id, c.transaction_date, c.status, c.quantity, c.unit_price, c.total_amount,
       c.discount_pct, c.shipping_cost, c.tax_amount, c.payment_method, c.customer_id,
       cu.first_name, cu.last_name, cu.email, cu.customer_segment, cu.country, cu.city, cu.signup_date,
       CAST(date_diff('day', cu.signup_date, CAST(c.transaction_date AS DATE)) AS INTEGER) AS customer_lifetime_days,
       coalesce(cu.customer_segment = 'Premium', false) AS is_premium_customer,
       c.product_id, p.product_name, p.category, p.subcategory, p.price, p.cost,
       CAST((c.unit_price - p.cost) * c.quantity AS DECIMAL(12,2)) AS profit,
       CAST(sign(CAST((c.unit_price - p.cost) * c.quantity * 100 AS BIGINT))
            * ((20000 * abs(CAST((c.unit_price - p.cost) * c.quantity * 100 AS BIGINT)) + CAST(c.total_amount * 100 AS BIGINT))
               // nullif(2 * CAST(c.total_amount * 100 AS BIGINT), 0)) * 0.01 AS DECIMAL(12,2)) AS profit_margin_pct,
       coalesce(c.total_amount >= 500, false) AS is_high_value
FROM ({{cleaned_rows}}) AS c
LEFT JOIN customers AS cu ON c.customer_id = cu.customer_id
LEFT JOIN products AS p ON c.product_id = p.product_id
