WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
clv AS (
  SELECT customer_id, CAST(datediff('day', max(order_date), DATE '2026-01-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM clv
