SELECT CASE WHEN p.product_id IS NULL THEN 'unknown' ELSE lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) END AS category,
       count(*) AS n_products,
       CAST(coalesce(sum(s.quantity_in_stock), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.quantity_in_stock * p.unit_cost), 0) AS DECIMAL(18,2)) AS value_at_cost,
       CAST(coalesce(sum(CASE WHEN p.product_id IS NOT NULL THEN s.quantity_in_stock * p.unit_price END), 0) AS DECIMAL(18,2)) AS value_at_price
FROM stock_levels s LEFT JOIN products p USING (product_id)
GROUP BY 1
