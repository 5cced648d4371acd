WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
bounds AS (SELECT min(order_date) AS d0, datediff('day', min(order_date), max(order_date)) AS t_max FROM shop_orders),
sold AS (
  SELECT l.product_id, datediff('day', b.d0, c.order_date) AS t, sum(l.quantity) AS u
  FROM lines l JOIN cur c USING (order_id), bounds b
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL GROUP BY 1, 2),
cuts AS (SELECT t_max - 7 * k AS s FROM bounds, (SELECT unnest(range(1, 9)) AS k) WHERE t_max - 7 * k >= 6),
series AS (
  SELECT p.product_id, p.s, CAST(d.t AS DOUBLE) AS t, CAST(coalesce(x.u, 0) AS DOUBLE) AS u
  FROM (SELECT DISTINCT product_id, s FROM sold, cuts WHERE t <= s) p
  JOIN (SELECT unnest(generate_series(0, t_max)) AS t FROM bounds) d ON d.t <= p.s
  LEFT JOIN sold x ON x.product_id = p.product_id AND x.t = d.t),
fit AS (
  SELECT product_id, s, regr_slope(u, t) AS b, avg(u) - regr_slope(u, t) * avg(t) AS a, 7 * avg(u) AS average
  FROM series GROUP BY ALL),
result AS (
  SELECT f.product_id, f.s, any_value(f.average) AS average, sum(greatest(0, f.a + f.b * (f.s + h.i))) AS trend,
         coalesce(sum(x.u), 0) AS actual
  FROM fit f CROSS JOIN (SELECT unnest(range(1, 8)) AS i) h LEFT JOIN sold x ON x.product_id = f.product_id AND x.t = f.s + h.i
  GROUP BY ALL)
SELECT product_id, count(*) AS n_weeks, CAST(sum(actual) AS BIGINT) AS actual_units,
       avg(abs(average - actual)) AS average_error, avg(abs(trend - actual)) AS trend_error
FROM result GROUP BY product_id
