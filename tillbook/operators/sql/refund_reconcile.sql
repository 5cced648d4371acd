WITH r AS (
  SELECT order_id, line_no, count(*) AS n_refunds, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS returned_quantity,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS refunded_amount
  FROM (SELECT DISTINCT * FROM order_refunds) GROUP BY ALL),
l AS (SELECT DISTINCT order_id, line_no, quantity, CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_amount, TRUE AS known FROM order_lines)
SELECT order_id, line_no, n_refunds, returned_quantity, refunded_amount, l.quantity AS sold_quantity, l.line_amount,
       CASE WHEN l.known IS NULL THEN 'unknown line' WHEN l.line_amount IS NULL THEN 'unpriced line'
            WHEN refunded_amount > l.line_amount THEN 'over amount' WHEN returned_quantity > l.quantity THEN 'over quantity' ELSE 'ok' END AS verdict
FROM r LEFT JOIN l USING (order_id, line_no)
