WITH u AS (
SELECT 'name' AS column_name, name AS value FROM personnel
UNION ALL SELECT 'gender' AS column_name, gender AS value FROM personnel
UNION ALL SELECT 'age' AS column_name, age AS value FROM personnel
UNION ALL SELECT 'role' AS column_name, role AS value FROM personnel
UNION ALL SELECT 'last_name' AS column_name, last_name AS value FROM personnel
UNION ALL SELECT 'first_name' AS column_name, first_name AS value FROM personnel
UNION ALL SELECT 'middle_initial' AS column_name, middle_initial AS value FROM personnel
UNION ALL SELECT 'other_last_names' AS column_name, other_last_names AS value FROM personnel
UNION ALL SELECT 'street' AS column_name, street AS value FROM personnel
UNION ALL SELECT 'apt' AS column_name, apt AS value FROM personnel
UNION ALL SELECT 'city' AS column_name, city AS value FROM personnel
UNION ALL SELECT 'state' AS column_name, state AS value FROM personnel
UNION ALL SELECT 'zip' AS column_name, zip AS value FROM personnel
UNION ALL SELECT 'birth_date' AS column_name, birth_date AS value FROM personnel
UNION ALL SELECT 'ssn' AS column_name, ssn AS value FROM personnel
UNION ALL SELECT 'email' AS column_name, email AS value FROM personnel
UNION ALL SELECT 'phone' AS column_name, phone AS value FROM personnel
UNION ALL SELECT 'status' AS column_name, status AS value FROM personnel
UNION ALL SELECT 'a_number' AS column_name, a_number AS value FROM personnel
UNION ALL SELECT 'i94_number' AS column_name, i94_number AS value FROM personnel
UNION ALL SELECT 'passport' AS column_name, passport AS value FROM personnel
UNION ALL SELECT 'country' AS column_name, country AS value FROM personnel
UNION ALL SELECT 'expiry_date' AS column_name, expiry_date AS value FROM personnel
UNION ALL SELECT 'signature' AS column_name, signature AS value FROM personnel
UNION ALL SELECT 'signed_date' AS column_name, signed_date AS value FROM personnel)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL OR value = '') AS n_missing, count(*) FILTER (WHERE value <> '' AND regexp_matches(value, '^\s+$')) AS n_blank, count(DISTINCT CASE WHEN value <> '' THEN value END) AS n_distinct FROM u GROUP BY column_name
