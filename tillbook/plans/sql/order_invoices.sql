WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
l AS (
  SELECT l.*, CAST(quantity * l.unit_price AS DECIMAL(18, 2)) AS amount, coalesce(p.name, l.product_id, '') AS described
  FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN products p USING (product_id)),
b AS (
  SELECT order_id, count(*) FILTER (WHERE amount IS NULL) AS n_unpriced, sum(amount) AS total,
         string_agg(concat_ws(chr(9), line_no, described, quantity, unit_price, amount), chr(10) ORDER BY line_no) FILTER (WHERE amount IS NOT NULL) AS items
  FROM l GROUP BY order_id)
SELECT order_id, order_date, customer_id, c.name AS bill_to, c.shipping_address AS ship_to, items, n_unpriced, total,
       CASE WHEN upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING' THEN total ELSE 0 END AS amount_due
FROM b JOIN cur USING (order_id) LEFT JOIN shop_customers c USING (customer_id) WHERE total IS NOT NULL
