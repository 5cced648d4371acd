WITH l AS (SELECT source_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM roster_lines),
tok AS (SELECT regexp_replace(split_part(t, ':', 1), '^\s+|\s+$', '', 'g') AS name,
               lower(regexp_replace(unnest(string_split(substr(t, strpos(t, ':') + 1), ',')), '^\s+|\s+$', '', 'g')) AS tk
        FROM l WHERE contains(t, ':')),
m AS (SELECT DISTINCT name,
             CASE WHEN tk IN ('mon', 'monday') THEN 'Mon' WHEN tk IN ('tue', 'tuesday') THEN 'Tue'
                  WHEN tk IN ('wed', 'wednesday') THEN 'Wed' WHEN tk IN ('thu', 'thursday') THEN 'Thu'
                  WHEN tk IN ('fri', 'friday') THEN 'Fri' WHEN tk IN ('sat', 'saturday') THEN 'Sat'
                  WHEN tk IN ('sun', 'sunday') THEN 'Sun' END AS weekday
      FROM tok),
days AS (SELECT unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS weekday)
SELECT d.weekday, count(m.name) AS n_people,
       coalesce(string_agg(m.name, ', ' ORDER BY m.name), '') AS people
FROM days d LEFT JOIN m ON m.weekday = d.weekday GROUP BY d.weekday
