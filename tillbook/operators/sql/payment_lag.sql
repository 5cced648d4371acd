WITH s AS (SELECT *, upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) AS st FROM shop_orders),
pend AS (SELECT order_id, min(updated_at) AS pending_at FROM s WHERE st = 'PENDING' GROUP BY order_id),
paid AS (SELECT s.order_id, min(s.updated_at) AS paid_at FROM s JOIN pend USING (order_id)
         WHERE s.st = 'PAID' AND s.updated_at > pend.pending_at GROUP BY s.order_id),
cur AS (SELECT order_id, customer_id FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT p.order_id, c.customer_id, p.pending_at, q.paid_at,
       epoch(q.paid_at - p.pending_at) / 3600.0 AS lag_hours
FROM pend p JOIN paid q USING (order_id) JOIN cur c USING (order_id)
