WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
daily AS (
  SELECT l.product_id, c.order_date, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM lines l JOIN cur c USING (order_id)
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL
  GROUP BY l.product_id, c.order_date)
SELECT product_id, order_date, units,
       CAST(sum(units) OVER (PARTITION BY product_id ORDER BY order_date) AS BIGINT) AS cumulative_units
FROM daily
