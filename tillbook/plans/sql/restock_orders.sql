WITH lines AS (SELECT DISTINCT * FROM order_lines),
span AS (SELECT datediff('day', min(order_date), max(order_date)) + 1 AS span_days FROM shop_orders),
units AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    AND order_id IN (SELECT order_id FROM shop_orders)
  GROUP BY product_id),
due AS (
  SELECT s.product_id, s.quantity_in_stock - s.reorder_point AS above, span.span_days, 7 * coalesce(u.units, 0) AS sold
  FROM stock_levels s LEFT JOIN units u USING (product_id), span
  WHERE s.reorder_point IS NOT NULL AND (s.quantity_in_stock - s.reorder_point) * span.span_days <= 7 * coalesce(u.units, 0)),
wanted AS (
  SELECT product_id, (SELECT min(q) FROM range(1, 1000000) r(q) WHERE (above + q) * span_days > sold) AS order_quantity FROM due)
SELECT product_id, supplier, order_quantity, unit_cost, CAST(order_quantity * unit_cost AS DECIMAL(18, 2)) AS order_cost,
       coalesce(sum(order_quantity * unit_cost) OVER (PARTITION BY supplier), 0) AS supplier_total
FROM wanted LEFT JOIN products USING (product_id)
