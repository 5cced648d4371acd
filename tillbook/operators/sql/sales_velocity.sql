WITH lines AS (SELECT DISTINCT * FROM order_lines),
span AS (SELECT CAST(datediff('day', min(order_date), max(order_date)) + 1 AS INTEGER) AS span_days FROM shop_orders)
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, span_days,
       CAST(sum(quantity) AS DOUBLE) / span_days AS units_per_day
FROM lines, span
WHERE product_id IS NOT NULL AND quantity IS NOT NULL
  AND order_id IN (SELECT order_id FROM shop_orders)
GROUP BY product_id, span_days
