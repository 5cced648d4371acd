WITH wf AS (SELECT record_no, coalesce(name, '') AS name, coalesce(gender, '') AS gender, coalesce(age, '') AS age, coalesce(role, '') AS role, coalesce(last_name, '') AS last_name, coalesce(first_name, '') AS first_name, coalesce(middle_initial, '') AS middle_initial, coalesce(other_last_names, '') AS other_last_names, coalesce(street, '') AS street, coalesce(apt, '') AS apt, coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip, coalesce(birth_date, '') AS birth_date, coalesce(ssn, '') AS ssn, coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(status, '') AS status, coalesce(a_number, '') AS a_number, coalesce(i94_number, '') AS i94_number, coalesce(passport, '') AS passport, coalesce(country, '') AS country, coalesce(expiry_date, '') AS expiry_date, coalesce(signature, '') AS signature, coalesce(signed_date, '') AS signed_date FROM personnel WHERE n_cells = 25)
SELECT record_no, CASE WHEN (CASE WHEN contains(lower(status), 'citizen of the united states') THEN 'CB_1' WHEN contains(lower(status), 'noncitizen national') THEN 'CB_2' WHEN contains(lower(status), 'lawful permanent resident') THEN 'CB_3' WHEN contains(lower(status), 'authorized to work') THEN 'CB_4' ELSE 'CB_1' END) = 'CB_4' THEN a_number ELSE '' END AS work_a_number, CASE WHEN (CASE WHEN contains(lower(status), 'citizen of the united states') THEN 'CB_1' WHEN contains(lower(status), 'noncitizen national') THEN 'CB_2' WHEN contains(lower(status), 'lawful permanent resident') THEN 'CB_3' WHEN contains(lower(status), 'authorized to work') THEN 'CB_4' ELSE 'CB_1' END) = 'CB_4' THEN i94_number ELSE '' END AS work_i94, CASE WHEN (CASE WHEN contains(lower(status), 'citizen of the united states') THEN 'CB_1' WHEN contains(lower(status), 'noncitizen national') THEN 'CB_2' WHEN contains(lower(status), 'lawful permanent resident') THEN 'CB_3' WHEN contains(lower(status), 'authorized to work') THEN 'CB_4' ELSE 'CB_1' END) = 'CB_4' THEN (CASE WHEN contains(expiry_date, '/') AND len(string_split(expiry_date, '/')) = 3 THEN (CASE WHEN length(string_split(expiry_date, '/')[1]) >= 2 THEN string_split(expiry_date, '/')[1] WHEN string_split(expiry_date, '/')[1] LIKE '-%' OR string_split(expiry_date, '/')[1] LIKE '+%' THEN left(string_split(expiry_date, '/')[1], 1) || '0' ELSE lpad(string_split(expiry_date, '/')[1], 2, '0') END) || (CASE WHEN length(string_split(expiry_date, '/')[2]) >= 2 THEN string_split(expiry_date, '/')[2] WHEN string_split(expiry_date, '/')[2] LIKE '-%' OR string_split(expiry_date, '/')[2] LIKE '+%' THEN left(string_split(expiry_date, '/')[2], 1) || '0' ELSE lpad(string_split(expiry_date, '/')[2], 2, '0') END) || string_split(expiry_date, '/')[3] ELSE expiry_date END) ELSE '' END AS work_expiry FROM wf
