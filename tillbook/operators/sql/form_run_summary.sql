SELECT count(*) AS records, count(*) FILTER (WHERE n_cells <> 25) AS rejected, count(DISTINCT CASE WHEN n_cells = 25 THEN 'i-9_' || replace(coalesce(first_name, ''), ' ', '_') || '_' || replace(coalesce(last_name, ''), ' ', '_') || '.pdf' END) AS forms FROM personnel
