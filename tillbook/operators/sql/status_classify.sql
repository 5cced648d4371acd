SELECT record_no, (CASE WHEN contains(lower(coalesce(status, '')), 'citizen of the united states') THEN 'CB_1' WHEN contains(lower(coalesce(status, '')), 'noncitizen national') THEN 'CB_2' WHEN contains(lower(coalesce(status, '')), 'lawful permanent resident') THEN 'CB_3' WHEN contains(lower(coalesce(status, '')), 'authorized to work') THEN 'CB_4' ELSE 'CB_1' END) AS status_code, (contains(lower(coalesce(status, '')), 'citizen of the united states') OR contains(lower(coalesce(status, '')), 'noncitizen national') OR contains(lower(coalesce(status, '')), 'lawful permanent resident') OR contains(lower(coalesce(status, '')), 'authorized to work')) AS status_matched FROM personnel
