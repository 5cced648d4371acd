WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT c.customer_id, c.name
FROM shop_customers c
WHERE c.customer_id IN (
  SELECT customer_id FROM cur
  WHERE upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING' AND customer_id IS NOT NULL)
