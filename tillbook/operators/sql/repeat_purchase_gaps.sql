WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
days AS (SELECT DISTINCT customer_id, order_date FROM cur WHERE customer_id IS NOT NULL),
gaps AS (SELECT customer_id,
                datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
         FROM days)
SELECT customer_id, count(*) AS n_gaps, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id
