WITH lines AS (SELECT DISTINCT * FROM order_lines),
agg AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS revenue
  FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY product_id)
SELECT a.product_id, a.units,
       CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(a.units * p.unit_cost AS DECIMAL(18,2)) AS cost,
       CAST(a.revenue - a.units * p.unit_cost AS DECIMAL(18,2)) AS profit
FROM agg a JOIN products p USING (product_id)
