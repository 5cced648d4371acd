WITH lines AS (SELECT DISTINCT * FROM order_lines),
span AS (SELECT datediff('day', min(order_date), max(order_date)) + 1 AS span_days FROM shop_orders),
units AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    AND order_id IN (SELECT order_id FROM shop_orders)
  GROUP BY product_id),
r AS (
  SELECT s.product_id, s.quantity_in_stock, s.reorder_point,
         CAST(coalesce(u.units, 0) AS DOUBLE) / span.span_days AS rate
  FROM stock_levels s LEFT JOIN units u USING (product_id), span
  WHERE s.reorder_point IS NOT NULL)
SELECT product_id, quantity_in_stock, reorder_point, rate,
       CASE WHEN rate > 0 THEN (quantity_in_stock - reorder_point) / rate END AS days_to_reorder
FROM r
