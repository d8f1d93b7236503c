-- The statistics and fate of each phishing feature in the next dataset version.
WITH chosen AS (SELECT 'phishing' AS use_case),
columns AS (
    SELECT column_name AS feature, 'numeric' AS kind, row_number() OVER () AS position
    FROM (DESCRIBE SELECT * EXCLUDE (line_id, url, status) FROM url_scans)
),
-- include stored_cells
findings AS (
    SELECT feature, position, avg(number) AS mean, stddev_samp(number) AS sd,
           nullif(corr(number, label), 'NaN') AS label_r,
           CASE WHEN count(DISTINCT [number]) = 1 THEN 'constant'
                WHEN abs(label_r) <= 0.1 THEN 'weak' END AS drop_reason
    FROM cells
    GROUP BY feature, position
),
written AS (SELECT count(*) AS n_rows FROM fitted)
-- include fit_report
