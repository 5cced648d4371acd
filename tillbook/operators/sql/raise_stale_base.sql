WITH pay AS (
  SELECT email_key, any_value(salary) AS salary
  FROM (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM salary_sheet)
  WHERE salary IS NOT NULL AND email_key IS NOT NULL AND email_key <> ''
  GROUP BY email_key HAVING count(*) = 1),
r AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, salary AS raise_salary
      FROM raise_sheet WHERE salary IS NOT NULL)
SELECT r.email_key, r.raise_salary, pay.salary AS payroll_salary,
       CAST(r.raise_salary - pay.salary AS DECIMAL(12,2)) AS diff
FROM r JOIN pay USING (email_key) WHERE r.raise_salary <> pay.salary
