-- Least products row per product_id, columns compared in table order, NULLs last.
SELECT product_id, product_name, category, subcategory, price, cost, stock_quantity, supplier_id, weight_kg, created_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST,
             price ASC NULLS LAST, cost ASC NULLS LAST, stock_quantity ASC NULLS LAST,
             supplier_id ASC NULLS LAST, weight_kg ASC NULLS LAST, created_date ASC NULLS LAST) AS _rn
  FROM products
) AS r WHERE _rn = 1
