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
l AS (SELECT source_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM roster_lines),
tok AS (SELECT regexp_replace(split_part(t, ':', 1), '^\s+|\s+$', '', 'g') AS name,
               lower(regexp_replace(unnest(string_split(substr(t, strpos(t, ':') + 1), ',')), '^\s+|\s+$', '', 'g')) AS tk
        FROM l WHERE contains(t, ':')),
m AS (SELECT DISTINCT name,
             CASE WHEN tk IN ('mon', 'monday') THEN 'Mon' WHEN tk IN ('tue', 'tuesday') THEN 'Tue'
                  WHEN tk IN ('wed', 'wednesday') THEN 'Wed' WHEN tk IN ('thu', 'thursday') THEN 'Thu'
                  WHEN tk IN ('fri', 'friday') THEN 'Fri' WHEN tk IN ('sat', 'saturday') THEN 'Sat'
                  WHEN tk IN ('sun', 'sunday') THEN 'Sun' END AS weekday
      FROM tok),
pay AS (WITH d AS (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM salary_sheet),
ok AS (SELECT * FROM d WHERE salary IS NOT NULL AND email_key IS NOT NULL AND email_key <> '')
SELECT email_key, any_value(name) AS name, any_value(job_title) AS job_title, any_value(salary) AS salary
FROM ok GROUP BY email_key HAVING count(*) = 1),
rec AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, name, role, phone FROM personnel WHERE n_cells = 25
  QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY record_no DESC) = 1),
people AS (
  SELECT coalesce(p.email_key, r.email_key) AS email_key, CASE WHEN p.email_key IS NULL THEN r.name ELSE p.name END AS name,
         CASE WHEN p.email_key IS NULL THEN r.role ELSE p.job_title END AS job_title, p.salary, r.phone
  FROM pay p FULL JOIN (SELECT * FROM rec WHERE email_key <> '') r ON p.email_key = r.email_key),
keyed AS (SELECT *, nullif(lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS k FROM people),
marked AS (SELECT *, k IS NOT NULL AND count(*) OVER (PARTITION BY k) > 1 AS shared FROM keyed)
SELECT email_key, name, job_title, salary, phone, shared AS name_shared,
       CASE WHEN NOT shared THEN (SELECT count(*) FROM att WHERE att.name = k) END AS days_attended,
       CASE WHEN NOT shared THEN (SELECT max(work_date) FROM att WHERE att.name = k) END AS last_attended,
       CASE WHEN NOT shared THEN coalesce((
         SELECT string_agg(weekday, ', ' ORDER BY list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], weekday))
         FROM (SELECT DISTINCT lower(regexp_replace(m.name, '\s+', ' ', 'g')) AS who, weekday FROM m WHERE weekday IS NOT NULL) WHERE who = k), '') END AS oncall_days
FROM marked
