WITH lines AS (SELECT DISTINCT * FROM order_lines),
agg AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS revenue
  FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY product_id),
profit AS (
  SELECT a.product_id, lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category,
         CAST(a.revenue - a.units * p.unit_cost AS DECIMAL(18,2)) AS profit
  FROM agg a JOIN products p USING (product_id)),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY profit DESC, product_id) AS INTEGER) AS rank,
         product_id, profit
  FROM profit WHERE profit IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3
