WITH lines AS (SELECT DISTINCT * FROM order_lines),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
tot AS (SELECT order_id, sum(quantity * unit_price) AS line_total FROM lines
        WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY order_id)
SELECT c.order_id, c.total_amount, CAST(coalesce(t.line_total, 0) AS DECIMAL(18,2)) AS line_total,
       coalesce(c.total_amount = CAST(coalesce(t.line_total, 0) AS DECIMAL(18,2)), false) AS matches
FROM cur c LEFT JOIN tot t USING (order_id)
