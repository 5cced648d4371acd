SELECT order_id, line_no, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_amount
FROM (SELECT DISTINCT * FROM order_lines)
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
