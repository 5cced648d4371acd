WITH k AS (
  SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM personnel WHERE n_cells = 25 AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> '')
SELECT email_key, record_no, first_name, last_name, status, n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY email_key) AS n_versions,
             row_number() OVER (PARTITION BY email_key ORDER BY record_no DESC) AS rn FROM k)
WHERE rn = 1
