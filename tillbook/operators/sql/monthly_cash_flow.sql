WITH v AS (SELECT DISTINCT order_id, updated_at, total_amount, coalesce(upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PAID', FALSE) AS paid FROM shop_orders),
came AS (
  SELECT order_id, (SELECT min(p.updated_at) FROM v p WHERE p.order_id = c.order_id AND p.paid
                    AND NOT EXISTS (SELECT 1 FROM v u WHERE u.order_id = p.order_id AND NOT u.paid AND u.updated_at > p.updated_at)) AS moved_at, total_amount
  FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1) c WHERE paid),
moved AS (
  SELECT moved_at, total_amount AS received, 0 AS refunded FROM came WHERE total_amount IS NOT NULL
  UNION ALL SELECT refunded_at, 0, amount FROM (SELECT DISTINCT * FROM order_refunds) WHERE amount IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(moved_at)), date_trunc('month', max(moved_at)), INTERVAL 1 MONTH)) AS DATE) AS month FROM moved),
sums AS (
  SELECT m.month, CAST(coalesce(sum(received), 0) AS DECIMAL(18, 2)) AS received, CAST(coalesce(sum(refunded), 0) AS DECIMAL(18, 2)) AS refunded
  FROM months m LEFT JOIN moved x ON CAST(date_trunc('month', x.moved_at) AS DATE) = m.month GROUP BY m.month)
SELECT month, received, refunded, received - refunded AS net, sum(received - refunded) OVER (ORDER BY month) AS balance FROM sums
