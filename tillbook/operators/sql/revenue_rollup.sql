WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
r AS (
  SELECT l.order_id, l.quantity, l.quantity * l.unit_price AS amount,
         date_trunc('month', c.order_date)::DATE AS month,
         coalesce(CASE WHEN p.product_id IS NOT NULL THEN lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) END, 'unknown') AS category
  FROM lines l JOIN cur c USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
  WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL)
SELECT month, category, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS n_orders
FROM r GROUP BY ROLLUP (month, category)
