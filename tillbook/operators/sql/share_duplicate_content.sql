WITH f AS (SELECT path, content, octet_length(content) AS size FROM share_files WHERE octet_length(content) > 0),
g AS (SELECT content, count(*) AS group_size, min(path) AS first_path FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.path, g.first_path, g.group_size, CAST(f.size AS BIGINT) AS size FROM f JOIN g USING (content)
