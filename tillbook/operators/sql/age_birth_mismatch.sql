WITH wf AS (SELECT record_no, coalesce(name, '') AS name, coalesce(gender, '') AS gender, coalesce(age, '') AS age, coalesce(role, '') AS role, coalesce(last_name, '') AS last_name, coalesce(first_name, '') AS first_name, coalesce(middle_initial, '') AS middle_initial, coalesce(other_last_names, '') AS other_last_names, coalesce(street, '') AS street, coalesce(apt, '') AS apt, coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip, coalesce(birth_date, '') AS birth_date, coalesce(ssn, '') AS ssn, coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(status, '') AS status, coalesce(a_number, '') AS a_number, coalesce(i94_number, '') AS i94_number, coalesce(passport, '') AS passport, coalesce(country, '') AS country, coalesce(expiry_date, '') AS expiry_date, coalesce(signature, '') AS signature, coalesce(signed_date, '') AS signed_date FROM personnel WHERE n_cells = 25),
a AS (SELECT record_no, (CASE WHEN regexp_full_match(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')::DATE END) AS b, (CASE WHEN regexp_full_match(regexp_replace(signed_date, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(signed_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')::DATE END) AS s, CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]{1,9}') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age FROM wf),
c AS (SELECT record_no, age, CAST(year(s) - year(b) - CASE WHEN month(s) < month(b) OR (month(s) = month(b) AND day(s) < day(b)) THEN 1 ELSE 0 END AS INTEGER) AS computed_age FROM a WHERE b IS NOT NULL AND s IS NOT NULL AND age IS NOT NULL)
SELECT record_no, age, computed_age FROM c WHERE age <> computed_age
