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
  SELECT name, work_date, clock_in, clock_out, source_file, loaded_at FROM cl WHERE work_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, work_date
                             ORDER BY loaded_at DESC, clock_in DESC NULLS LAST, clock_out DESC NULLS LAST, source_file DESC) = 1),
mins AS (
  SELECT *, CAST(CASE WHEN clock_in IS NULL OR clock_out IS NULL THEN NULL
              ELSE ((CAST(left(clock_out, 2) AS INTEGER) * 60 + CAST(right(clock_out, 2) AS INTEGER))
                  - (CAST(left(clock_in, 2) AS INTEGER) * 60 + CAST(right(clock_in, 2) AS INTEGER)) + 1440) % 1440 END AS INTEGER) AS minutes,
         clock_in > '09:00' AS late, clock_out < '17:30' AS left_early
  FROM att)
SELECT p.name, d.work_date
FROM (SELECT DISTINCT name FROM att) p, (SELECT DISTINCT work_date FROM att) d
WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.name = p.name AND a.work_date = d.work_date)
