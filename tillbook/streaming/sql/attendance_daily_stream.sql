WITH cl AS (
  SELECT lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name,
         CASE WHEN regexp_full_match(regexp_replace(work_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(regexp_replace(work_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS work_date,
         CASE WHEN regexp_full_match(regexp_replace(clock_in, '^\s+|\s+$', '', 'g'), '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN regexp_replace(clock_in, '^\s+|\s+$', '', 'g') END AS clock_in,
         CASE WHEN regexp_full_match(regexp_replace(clock_out, '^\s+|\s+$', '', 'g'), '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN regexp_replace(clock_out, '^\s+|\s+$', '', 'g') END AS clock_out,
         source_file, loaded_at
  FROM punches),
att AS (
  SELECT name, work_date, clock_in, clock_out FROM cl
  WHERE work_date IS NOT NULL AND loaded_at < timezone('UTC', CAST(work_date + INTERVAL 3 DAY AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY name, work_date
                             ORDER BY loaded_at DESC, clock_in DESC NULLS LAST, clock_out DESC NULLS LAST, source_file DESC) = 1)
SELECT work_date, count(DISTINCT name) AS present,
       count(*) FILTER (WHERE clock_in > '09:00') AS late,
       count(*) FILTER (WHERE clock_out IS NULL) AS missing_out
FROM att GROUP BY work_date
