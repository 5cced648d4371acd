WITH d AS (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM salary_sheet),
ok AS (SELECT * FROM d WHERE salary IS NOT NULL AND email_key IS NOT NULL AND email_key <> '')
SELECT email_key, any_value(name) AS name, any_value(job_title) AS job_title, any_value(salary) AS salary
FROM ok GROUP BY email_key HAVING count(*) = 1
