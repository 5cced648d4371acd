WITH pay AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, min(name) AS payroll_name FROM salary_sheet WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> '' GROUP BY 1),
per AS (SELECT email_key, name AS personnel_name
        FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, name,
                     row_number() OVER (PARTITION BY lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) ORDER BY record_no DESC) AS rn
              FROM personnel WHERE n_cells = 25 AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> '')
        WHERE rn = 1)
SELECT coalesce(pay.email_key, per.email_key) AS email_key, pay.email_key IS NOT NULL AS in_payroll, per.email_key IS NOT NULL AS in_personnel, pay.payroll_name, per.personnel_name FROM pay FULL OUTER JOIN per ON pay.email_key = per.email_key
