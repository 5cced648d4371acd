WITH u AS (
SELECT record_no, 'name' AS column_name, coalesce(name, '') AS value FROM personnel
UNION ALL SELECT record_no, 'gender' AS column_name, coalesce(gender, '') AS value FROM personnel
UNION ALL SELECT record_no, 'age' AS column_name, coalesce(age, '') AS value FROM personnel
UNION ALL SELECT record_no, 'role' AS column_name, coalesce(role, '') AS value FROM personnel
UNION ALL SELECT record_no, 'last_name' AS column_name, coalesce(last_name, '') AS value FROM personnel
UNION ALL SELECT record_no, 'first_name' AS column_name, coalesce(first_name, '') AS value FROM personnel
UNION ALL SELECT record_no, 'middle_initial' AS column_name, coalesce(middle_initial, '') AS value FROM personnel
UNION ALL SELECT record_no, 'other_last_names' AS column_name, coalesce(other_last_names, '') AS value FROM personnel
UNION ALL SELECT record_no, 'street' AS column_name, coalesce(street, '') AS value FROM personnel
UNION ALL SELECT record_no, 'apt' AS column_name, coalesce(apt, '') AS value FROM personnel
UNION ALL SELECT record_no, 'city' AS column_name, coalesce(city, '') AS value FROM personnel
UNION ALL SELECT record_no, 'state' AS column_name, coalesce(state, '') AS value FROM personnel
UNION ALL SELECT record_no, 'zip' AS column_name, coalesce(zip, '') AS value FROM personnel
UNION ALL SELECT record_no, 'birth_date' AS column_name, coalesce(birth_date, '') AS value FROM personnel
UNION ALL SELECT record_no, 'ssn' AS column_name, coalesce(ssn, '') AS value FROM personnel
UNION ALL SELECT record_no, 'email' AS column_name, coalesce(email, '') AS value FROM personnel
UNION ALL SELECT record_no, 'phone' AS column_name, coalesce(phone, '') AS value FROM personnel
UNION ALL SELECT record_no, 'status' AS column_name, coalesce(status, '') AS value FROM personnel
UNION ALL SELECT record_no, 'a_number' AS column_name, coalesce(a_number, '') AS value FROM personnel
UNION ALL SELECT record_no, 'i94_number' AS column_name, coalesce(i94_number, '') AS value FROM personnel
UNION ALL SELECT record_no, 'passport' AS column_name, coalesce(passport, '') AS value FROM personnel
UNION ALL SELECT record_no, 'country' AS column_name, coalesce(country, '') AS value FROM personnel
UNION ALL SELECT record_no, 'expiry_date' AS column_name, coalesce(expiry_date, '') AS value FROM personnel
UNION ALL SELECT record_no, 'signature' AS column_name, coalesce(signature, '') AS value FROM personnel
UNION ALL SELECT record_no, 'signed_date' AS column_name, coalesce(signed_date, '') AS value FROM personnel)
SELECT record_no, column_name, value, regexp_replace(value, '([\\()])', '\\\1', 'g') AS escaped FROM u WHERE regexp_matches(value, '[\\()]')
