WITH pay AS (
  SELECT email_key, any_value(name) AS name, any_value(job_title) AS job_title, any_value(salary) AS salary
  FROM (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM salary_sheet)
  WHERE salary IS NOT NULL AND email_key IS NOT NULL AND email_key <> ''
  GROUP BY email_key HAVING count(*) = 1),
rs AS (
  SELECT email_key, any_value(salary) AS raise_salary, any_value(pct) AS pct, any_value(new_salary) AS stored_new_salary
  FROM (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM raise_sheet)
  WHERE email_key IS NOT NULL AND email_key <> ''
  GROUP BY email_key HAVING count(*) = 1),
j AS (
  SELECT pay.*, rs.email_key IS NOT NULL AS matched, rs.stored_new_salary,
         CASE WHEN rs.email_key IS NULL THEN CAST(0 AS DECIMAL(5,2)) ELSE rs.pct END AS pct
  FROM pay LEFT JOIN rs USING (email_key)),
c AS (SELECT *, CAST(round(salary * (100 + pct) / 100, 2) AS DECIMAL(12,2)) AS computed_salary FROM j)
SELECT regexp_replace(job_title, '^\s+|\s+$', '', 'g') AS job_title, count(*) AS n_raised,
       CAST(sum(computed_salary - salary) AS DECIMAL(18,2)) AS increase, avg(CAST(pct AS DOUBLE)) AS mean_pct
FROM c WHERE pct > 0 AND computed_salary IS NOT NULL GROUP BY 1
