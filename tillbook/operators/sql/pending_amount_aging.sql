WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
p AS (SELECT datediff('day', order_date, DATE '2026-01-01') AS age, total_amount FROM cur
      WHERE upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'PENDING')
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       count(*) AS n_orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS amount
FROM p GROUP BY 1
