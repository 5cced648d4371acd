WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.line_no, l.product_id, l.unit_price, p.unit_price AS catalog_price,
       CAST(l.unit_price - p.unit_price AS DOUBLE) / CAST(p.unit_price AS DOUBLE) * 100 AS diff_pct
FROM lines l JOIN products p USING (product_id)
WHERE l.unit_price IS NOT NULL AND p.unit_price IS NOT NULL AND p.unit_price > 0
  AND l.unit_price <> p.unit_price
