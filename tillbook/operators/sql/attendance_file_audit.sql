SELECT source_file, count(*) AS n_rows,
       count(*) - count(DISTINCT (name, work_date, clock_in, clock_out, source_file, loaded_at)) AS n_repeated,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(work_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND try_strptime(regexp_replace(work_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL, false)) AS bad_dates,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(clock_in, '^\s+|\s+$', '', 'g'), '([01][0-9]|2[0-3]):[0-5][0-9]'), false)
                           OR NOT coalesce(regexp_full_match(regexp_replace(clock_out, '^\s+|\s+$', '', 'g'), '([01][0-9]|2[0-3]):[0-5][0-9]'), false)) AS bad_times,
       count(DISTINCT lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS n_people,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM punches GROUP BY source_file
