WITH pay AS (
  SELECT email_key, any_value(job_title) AS job_title, any_value(salary) AS salary
  FROM (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM salary_sheet)
  WHERE salary IS NOT NULL AND email_key IS NOT NULL AND email_key <> ''
  GROUP BY email_key HAVING count(*) = 1)
SELECT regexp_replace(job_title, '^\s+|\s+$', '', 'g') AS job_title, count(*) AS n,
       min(salary) AS min_salary, max(salary) AS max_salary, avg(CAST(salary AS DOUBLE)) AS mean_salary,
       median(CAST(salary AS DOUBLE)) AS median_salary
FROM pay GROUP BY 1
