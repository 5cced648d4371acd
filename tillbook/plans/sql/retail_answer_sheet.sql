WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
span AS (SELECT datediff('day', min(order_date), max(order_date)) + 1 AS span_days FROM shop_orders),
units AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
  GROUP BY product_id),
reorder AS (
  SELECT s.product_id FROM stock_levels s LEFT JOIN units u USING (product_id), span
  WHERE s.reorder_point IS NOT NULL
    AND (s.quantity_in_stock - s.reorder_point) * span.span_days <= 7 * coalesce(u.units, 0)),
agg AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS revenue FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id),
profit AS (SELECT a.product_id, a.revenue - a.units * p.unit_cost AS profit FROM agg a JOIN products p USING (product_id)),
top3 AS (SELECT product_id, row_number() OVER (ORDER BY profit DESC, product_id) AS rk FROM profit WHERE profit IS NOT NULL
         ORDER BY profit DESC, product_id LIMIT 3),
pend AS (
  SELECT c.customer_id, c.name FROM shop_customers c
  WHERE c.customer_id IN (SELECT customer_id FROM cur
                          WHERE upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING'))
SELECT 1 AS question_no, coalesce((SELECT string_agg(product_id, ', ' ORDER BY product_id) FROM reorder), '') AS answer,
       (SELECT count(*) FROM reorder) AS n_items
UNION ALL
SELECT 2, coalesce((SELECT string_agg(product_id, ', ' ORDER BY rk) FROM top3), ''), (SELECT count(*) FROM top3)
UNION ALL
SELECT 3, coalesce((SELECT string_agg(name, ', ' ORDER BY name, customer_id) FROM pend), ''), (SELECT count(*) FROM pend)
