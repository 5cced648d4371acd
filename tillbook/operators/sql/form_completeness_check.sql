WITH named AS (
  SELECT *, 'i-9_' || replace(coalesce(first_name, ''), ' ', '_') || '_' || replace(coalesce(last_name, ''), ' ', '_') || '.pdf' AS file_name,
         lower(coalesce(status, '')) AS phrase
  FROM personnel WHERE n_cells = 25),
kept AS (
  SELECT *, CASE WHEN contains(phrase, 'citizen of the united states') THEN 'CB_1' WHEN contains(phrase, 'noncitizen national') THEN 'CB_2'
                 WHEN contains(phrase, 'lawful permanent resident') THEN 'CB_3' WHEN contains(phrase, 'authorized to work') THEN 'CB_4' END AS code
  FROM named QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY record_no DESC) = 1),
lacking AS (
  SELECT file_name, record_no AS row_id, coalesce(code, 'CB_1') AS status_code, list_filter([
    CASE WHEN coalesce(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') = '' THEN 'last_name' END,
    CASE WHEN coalesce(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') = '' THEN 'first_name' END,
    CASE WHEN coalesce(regexp_replace(street, '^\s+|\s+$', '', 'g'), '') = '' THEN 'street' END,
    CASE WHEN coalesce(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') = '' THEN 'city' END,
    CASE WHEN coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') = '' THEN 'state' END,
    CASE WHEN coalesce(regexp_replace(zip, '^\s+|\s+$', '', 'g'), '') = '' THEN 'zip' END,
    CASE WHEN coalesce(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '') = '' THEN 'birth_date' END,
    CASE WHEN code IS NULL THEN 'status' END,
    CASE WHEN coalesce(regexp_replace(signature, '^\s+|\s+$', '', 'g'), '') = '' THEN 'signature' END,
    CASE WHEN coalesce(regexp_replace(signed_date, '^\s+|\s+$', '', 'g'), '') = '' THEN 'signed_date' END,
    CASE WHEN code = 'CB_3' AND coalesce(regexp_replace(a_number, '^\s+|\s+$', '', 'g'), '') = '' THEN 'a_number' END,
    CASE WHEN code = 'CB_4' AND coalesce(regexp_replace(a_number, '^\s+|\s+$', '', 'g'), '') = '' AND coalesce(regexp_replace(i94_number, '^\s+|\s+$', '', 'g'), '') = ''
              AND (coalesce(regexp_replace(passport, '^\s+|\s+$', '', 'g'), '') = '' OR coalesce(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') = '') THEN 'document' END],
    lambda entry: entry IS NOT NULL) AS entries
  FROM kept)
SELECT file_name, row_id, status_code, len(entries) AS n_missing, array_to_string(entries, ', ') AS missing FROM lacking WHERE len(entries) > 0
