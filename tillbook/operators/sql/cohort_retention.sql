WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM cur WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
g AS (SELECT cohort_month,
             CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
             count(DISTINCT customer_id) AS customers
      FROM c GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.customers, z.customers AS cohort_size
FROM g JOIN g z ON z.cohort_month = g.cohort_month AND z.months_since = 0
