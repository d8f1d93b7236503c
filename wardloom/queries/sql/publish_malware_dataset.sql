-- The statistics and fate of each malware feature in the next dataset version.
WITH chosen AS (SELECT 'malware' AS use_case),
columns AS (
    SELECT column_name AS feature, 'numeric' AS kind, row_number() OVER () AS position
    FROM (DESCRIBE SELECT * EXCLUDE (line_id, file_name, md5, legitimate) FROM executables)
),
-- include stored_cells
-- include feature_pairs
findings AS (
    SELECT feature, position, avg(box_cox) AS mean, stddev_samp(box_cox) AS sd,
           CASE WHEN count(DISTINCT box_cox) < 2 THEN 'constant'
                WHEN feature IN (SELECT feature FROM collinear) THEN 'collinear' END AS drop_reason
    FROM cells
    GROUP BY feature, position
),
written AS (
    SELECT count(*) AS n_rows FROM fitted
    WHERE uid NOT IN (
        SELECT line_id FROM cells JOIN findings USING (feature) WHERE drop_reason IS NULL AND box_cox IS NULL
    )
)
-- include fit_report
