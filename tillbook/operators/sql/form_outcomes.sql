SELECT record_no, n_cells = 25 AS ok, CASE WHEN n_cells < 25 THEN 'short row' WHEN n_cells > 25 THEN 'long row' END AS reason FROM personnel
