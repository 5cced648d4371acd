SELECT order_id, customer_id, order_date, payment_status, total_amount, updated_at, n_versions
FROM (SELECT *, count(DISTINCT updated_at) OVER (PARTITION BY order_id) AS n_versions,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
      FROM shop_orders)
WHERE rn = 1
