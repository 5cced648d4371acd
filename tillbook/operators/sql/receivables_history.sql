WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM shop_orders),
known AS (
  SELECT m.month, o.* FROM months m JOIN shop_orders o ON o.updated_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.updated_at DESC) = 1),
pending AS (SELECT * FROM known WHERE upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING')
SELECT m.month, count(p.order_id) AS n_pending, CAST(coalesce(sum(p.total_amount), 0) AS DECIMAL(18, 2)) AS pending_amount,
       min(p.order_date) AS oldest_order_date
FROM months m LEFT JOIN pending p USING (month) GROUP BY m.month
