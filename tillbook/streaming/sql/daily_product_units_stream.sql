WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT c.order_date, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, count(*) AS n_lines
FROM lines l JOIN cur c USING (order_id)
WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL
GROUP BY 1, 2
