WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT 'lines_without_order' AS check_name, count(*) AS n FROM lines WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'lines_null_product', count(*) FROM lines WHERE product_id IS NULL
UNION ALL SELECT 'lines_unknown_product', count(*) FROM lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'orders_null_customer', count(*) FROM cur WHERE customer_id IS NULL
UNION ALL SELECT 'orders_unknown_customer', count(*) FROM cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION ALL SELECT 'stock_unknown_product', count(*) FROM stock_levels WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'catalog_without_stock', count(*) FROM products WHERE product_id NOT IN (SELECT product_id FROM stock_levels WHERE product_id IS NOT NULL)
