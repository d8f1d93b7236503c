-- The statistics and fate of each intrusion feature in the next dataset version.
WITH chosen AS (SELECT 'intrusion' AS use_case),
columns AS (
    SELECT column_name AS feature, if(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
           row_number() OVER () AS position
    FROM (DESCRIBE SELECT * EXCLUDE (line_id, outcome) FROM connections)
),
-- include stored_cells
findings AS (
    SELECT feature, kind, position, avg(number) AS mean, stddev_samp(number) AS sd,
           CASE WHEN kind = 'categorical' THEN count(DISTINCT text)::INT END AS n_categories,
           nullif(corr(coalesce(code, number), label), 'NaN') AS label_r,
           CASE WHEN count(DISTINCT coalesce(code, number)) < 2 THEN 'constant'
                WHEN abs(label_r) <= 0.05 THEN 'weak' END AS drop_reason
    FROM cells
    GROUP BY feature, kind, position
),
written AS (SELECT count(*) AS n_rows FROM fitted)
-- include fit_report
