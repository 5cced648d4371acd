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
plans AS (
  SELECT lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name, plan_id, valid_from, days FROM shift_plans),
held AS (
  SELECT p.name, c.work_date, list_filter(p.days, lambda d: d.weekday = strftime(c.work_date, '%a'))[1] AS shift
  FROM plans p JOIN (SELECT DISTINCT work_date FROM att) c ON p.valid_from <= c.work_date
  QUALIFY row_number() OVER (PARTITION BY p.name, c.work_date ORDER BY p.valid_from DESC, p.plan_id DESC) = 1),
both_sides AS (
  SELECT coalesce(h.name, a.name) AS name, coalesce(h.work_date, a.work_date) AS work_date, h.shift, a.clock_in, a.clock_out,
         CASE WHEN a.name IS NULL THEN 'absent' WHEN h.name IS NULL THEN 'unplanned' ELSE 'worked' END AS status
  FROM (SELECT * FROM held WHERE shift IS NOT NULL) h FULL JOIN att a ON h.name = a.name AND h.work_date = a.work_date),
minutes AS (
  SELECT *, CASE WHEN regexp_full_match(shift.start_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
                 THEN date_diff('minute', CAST(shift.start_time AS TIME), CAST(clock_in AS TIME)) END AS late,
         CASE WHEN regexp_full_match(shift.end_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN date_diff('minute', CAST(clock_out AS TIME), CAST(shift.end_time AS TIME)) END AS early
  FROM both_sides)
SELECT name, work_date, status, shift.start_time AS planned_start, shift.end_time AS planned_end,
       CASE WHEN late IS NOT NULL THEN greatest(0, (late + 2160) % 1440 - 720) END AS late_minutes,
       CASE WHEN early IS NOT NULL THEN greatest(0, (early + 2160) % 1440 - 720) END AS early_minutes
FROM minutes
