WITH items AS (SELECT DISTINCT order_id, product_id FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
