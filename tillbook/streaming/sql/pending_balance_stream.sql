WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT customer_id, count(*) AS n_pending, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS pending_amount
FROM cur
WHERE customer_id IS NOT NULL AND upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING'
GROUP BY customer_id
