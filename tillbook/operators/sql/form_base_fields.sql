WITH wf AS (SELECT record_no, coalesce(name, '') AS name, coalesce(gender, '') AS gender, coalesce(age, '') AS age, coalesce(role, '') AS role, coalesce(last_name, '') AS last_name, coalesce(first_name, '') AS first_name, coalesce(middle_initial, '') AS middle_initial, coalesce(other_last_names, '') AS other_last_names, coalesce(street, '') AS street, coalesce(apt, '') AS apt, coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip, coalesce(birth_date, '') AS birth_date, coalesce(ssn, '') AS ssn, coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(status, '') AS status, coalesce(a_number, '') AS a_number, coalesce(i94_number, '') AS i94_number, coalesce(passport, '') AS passport, coalesce(country, '') AS country, coalesce(expiry_date, '') AS expiry_date, coalesce(signature, '') AS signature, coalesce(signed_date, '') AS signed_date FROM personnel WHERE n_cells = 25),
f AS (
SELECT record_no, 1 AS pos, 'Last Name (Family Name)' AS field, last_name AS value FROM wf
UNION ALL SELECT record_no, 2 AS pos, 'First Name Given Name' AS field, first_name AS value FROM wf
UNION ALL SELECT record_no, 3 AS pos, 'Employee Middle Initial (if any)' AS field, middle_initial AS value FROM wf
UNION ALL SELECT record_no, 4 AS pos, 'Employee Other Last Names Used (if any)' AS field, other_last_names AS value FROM wf
UNION ALL SELECT record_no, 5 AS pos, 'Address Street Number and Name' AS field, street AS value FROM wf
UNION ALL SELECT record_no, 6 AS pos, 'Apt Number (if any)' AS field, apt AS value FROM wf
UNION ALL SELECT record_no, 7 AS pos, 'City or Town' AS field, city AS value FROM wf
UNION ALL SELECT record_no, 8 AS pos, 'State' AS field, state AS value FROM wf
UNION ALL SELECT record_no, 9 AS pos, 'ZIP Code' AS field, zip AS value FROM wf
UNION ALL SELECT record_no, 10 AS pos, 'Date of Birth mmddyyyy' AS field, (CASE WHEN contains(birth_date, '/') AND len(string_split(birth_date, '/')) = 3 THEN (CASE WHEN length(string_split(birth_date, '/')[1]) >= 2 THEN string_split(birth_date, '/')[1] WHEN string_split(birth_date, '/')[1] LIKE '-%' OR string_split(birth_date, '/')[1] LIKE '+%' THEN left(string_split(birth_date, '/')[1], 1) || '0' ELSE lpad(string_split(birth_date, '/')[1], 2, '0') END) || (CASE WHEN length(string_split(birth_date, '/')[2]) >= 2 THEN string_split(birth_date, '/')[2] WHEN string_split(birth_date, '/')[2] LIKE '-%' OR string_split(birth_date, '/')[2] LIKE '+%' THEN left(string_split(birth_date, '/')[2], 1) || '0' ELSE lpad(string_split(birth_date, '/')[2], 2, '0') END) || string_split(birth_date, '/')[3] ELSE birth_date END) AS value FROM wf
UNION ALL SELECT record_no, 11 AS pos, 'US Social Security Number' AS field, replace(ssn, '-', '') AS value FROM wf
UNION ALL SELECT record_no, 12 AS pos, 'Employees E-mail Address' AS field, email AS value FROM wf
UNION ALL SELECT record_no, 13 AS pos, 'Telephone Number' AS field, (CASE WHEN starts_with(phone, '+') THEN regexp_replace(phone, '[^+\p{Nd}]', '', 'g') ELSE regexp_replace(phone, '[^\p{Nd}]', '', 'g') END) AS value FROM wf
UNION ALL SELECT record_no, 14 AS pos, 'Signature of Employee' AS field, signature AS value FROM wf
UNION ALL SELECT record_no, 15 AS pos, 'Today''s Date mmddyyy' AS field, (CASE WHEN contains(signed_date, '/') AND len(string_split(signed_date, '/')) = 3 THEN (CASE WHEN length(string_split(signed_date, '/')[1]) >= 2 THEN string_split(signed_date, '/')[1] WHEN string_split(signed_date, '/')[1] LIKE '-%' OR string_split(signed_date, '/')[1] LIKE '+%' THEN left(string_split(signed_date, '/')[1], 1) || '0' ELSE lpad(string_split(signed_date, '/')[1], 2, '0') END) || (CASE WHEN length(string_split(signed_date, '/')[2]) >= 2 THEN string_split(signed_date, '/')[2] WHEN string_split(signed_date, '/')[2] LIKE '-%' OR string_split(signed_date, '/')[2] LIKE '+%' THEN left(string_split(signed_date, '/')[2], 1) || '0' ELSE lpad(string_split(signed_date, '/')[2], 2, '0') END) || string_split(signed_date, '/')[3] ELSE signed_date END) AS value FROM wf)
SELECT record_no, CAST(pos AS INTEGER) AS pos, field, value FROM f WHERE value <> ''
