SELECT CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
       count(*) AS n_files, CAST(sum(octet_length(content)) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE octet_length(content) = 0) AS n_empty, max(modified_at) AS latest_modified
FROM share_files GROUP BY 1
