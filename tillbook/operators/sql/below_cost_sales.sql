WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.product_id, count(*) AS n_lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum((p.unit_cost - l.unit_price) * l.quantity) AS DECIMAL(18,2)) AS loss
FROM lines l JOIN products p USING (product_id)
WHERE l.quantity > 0 AND l.unit_price IS NOT NULL AND p.unit_cost IS NOT NULL
  AND l.unit_price < p.unit_cost
GROUP BY l.product_id
