WITH wf AS (SELECT record_no, coalesce(name, '') AS name, coalesce(gender, '') AS gender, coalesce(age, '') AS age, coalesce(role, '') AS role, coalesce(last_name, '') AS last_name, coalesce(first_name, '') AS first_name, coalesce(middle_initial, '') AS middle_initial, coalesce(other_last_names, '') AS other_last_names, coalesce(street, '') AS street, coalesce(apt, '') AS apt, coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip, coalesce(birth_date, '') AS birth_date, coalesce(ssn, '') AS ssn, coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(status, '') AS status, coalesce(a_number, '') AS a_number, coalesce(i94_number, '') AS i94_number, coalesce(passport, '') AS passport, coalesce(country, '') AS country, coalesce(expiry_date, '') AS expiry_date, coalesce(signature, '') AS signature, coalesce(signed_date, '') AS signed_date FROM personnel WHERE n_cells = 25),
ws AS (SELECT * REPLACE (coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name, coalesce(status, '') AS status) FROM personnel WHERE n_cells = 25),
named AS (SELECT *, 'i-9_' || replace(first_name, ' ', '_') || '_' || replace(last_name, ' ', '_') || '.pdf' AS file_name FROM ws),
kept AS (SELECT * FROM named QUALIFY record_no = max(record_no) OVER (PARTITION BY file_name))
SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, (CASE WHEN contains(lower(status), 'citizen of the united states') THEN 'CB_1' WHEN contains(lower(status), 'noncitizen national') THEN 'CB_2' WHEN contains(lower(status), 'lawful permanent resident') THEN 'CB_3' WHEN contains(lower(status), 'authorized to work') THEN 'CB_4' ELSE 'CB_1' END) AS status_code, count(*) AS n_forms, count(*) FILTER (WHERE NOT (contains(lower(status), 'citizen of the united states') OR contains(lower(status), 'noncitizen national') OR contains(lower(status), 'lawful permanent resident') OR contains(lower(status), 'authorized to work'))) AS n_unmatched FROM kept GROUP BY 1, 2
