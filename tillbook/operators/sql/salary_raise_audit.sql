WITH d AS (SELECT DISTINCT * FROM raise_sheet),
c AS (SELECT *, CAST(round(salary * (100 + pct) / 100, 2) AS DECIMAL(12,2)) AS computed_salary FROM d)
SELECT email, new_salary, computed_salary, CAST(new_salary - computed_salary AS DECIMAL(12,2)) AS delta
FROM c WHERE new_salary IS DISTINCT FROM computed_salary
