WITH wf AS (SELECT record_no, coalesce(name, '') AS name, coalesce(gender, '') AS gender, coalesce(age, '') AS age, coalesce(role, '') AS role, coalesce(last_name, '') AS last_name, coalesce(first_name, '') AS first_name, coalesce(middle_initial, '') AS middle_initial, coalesce(other_last_names, '') AS other_last_names, coalesce(street, '') AS street, coalesce(apt, '') AS apt, coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip, coalesce(birth_date, '') AS birth_date, coalesce(ssn, '') AS ssn, coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(status, '') AS status, coalesce(a_number, '') AS a_number, coalesce(i94_number, '') AS i94_number, coalesce(passport, '') AS passport, coalesce(country, '') AS country, coalesce(expiry_date, '') AS expiry_date, coalesce(signature, '') AS signature, coalesce(signed_date, '') AS signed_date FROM personnel WHERE n_cells = 25),
s AS (SELECT record_no, (CASE WHEN contains(lower(status), 'citizen of the united states') THEN 'CB_1' WHEN contains(lower(status), 'noncitizen national') THEN 'CB_2' WHEN contains(lower(status), 'lawful permanent resident') THEN 'CB_3' WHEN contains(lower(status), 'authorized to work') THEN 'CB_4' ELSE 'CB_1' END) AS code FROM wf)
SELECT record_no, code AS status_code, CASE WHEN code = 'CB_1' THEN 'On' ELSE '' END AS cb_1, CASE WHEN code = 'CB_2' THEN 'On' ELSE '' END AS cb_2, CASE WHEN code = 'CB_3' THEN 'On' ELSE '' END AS cb_3, CASE WHEN code = 'CB_4' THEN 'On' ELSE '' END AS cb_4 FROM s
