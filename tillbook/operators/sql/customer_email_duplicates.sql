WITH k AS (
  SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM shop_customers),
g AS (SELECT email_key, count(*) AS n_accounts, min(customer_id) AS first_customer_id
      FROM k WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(*) >= 2)
SELECT k.customer_id, k.email_key, g.n_accounts, g.first_customer_id FROM k JOIN g USING (email_key)
