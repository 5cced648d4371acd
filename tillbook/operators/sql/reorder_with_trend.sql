WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
bounds AS (SELECT min(order_date) AS d0, datediff('day', min(order_date), max(order_date)) AS t_max FROM shop_orders),
sold AS (
  SELECT l.product_id, datediff('day', b.d0, c.order_date) AS t, sum(l.quantity) AS u
  FROM lines l JOIN cur c USING (order_id), bounds b
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL
  GROUP BY 1, 2),
grid AS (
  SELECT p.product_id, d.t
  FROM (SELECT DISTINCT product_id FROM sold) p,
       (SELECT generate_series AS t FROM bounds, generate_series(0, bounds.t_max)) d),
series AS (
  SELECT g.product_id, CAST(g.t AS DOUBLE) AS t, CAST(coalesce(s.u, 0) AS DOUBLE) AS u
  FROM grid g LEFT JOIN sold s USING (product_id, t)),
fit AS (
  SELECT product_id,
         coalesce(regr_slope(u, t), 0) AS slope,
         avg(u) - coalesce(regr_slope(u, t), 0) * avg(t) AS intercept
  FROM series GROUP BY product_id),
fc AS (
  SELECT f.product_id, sum(greatest(0, f.intercept + f.slope * h.t)) AS forecast_7d
  FROM fit f, (SELECT generate_series AS t FROM bounds, generate_series(bounds.t_max + 1, bounds.t_max + 7)) h
  GROUP BY f.product_id)
SELECT s.product_id, s.quantity_in_stock, s.reorder_point, coalesce(fc.forecast_7d, 0.0) AS forecast_7d
FROM stock_levels s LEFT JOIN fc USING (product_id)
WHERE s.reorder_point IS NOT NULL
  AND s.quantity_in_stock - coalesce(fc.forecast_7d, 0.0) <= s.reorder_point
