WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT customer_id, count(*) AS n_orders, min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_spent,
       count(*) FILTER (WHERE upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING') AS n_pending
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
