-- The statistics and fate of each network flow feature in the next dataset version.
WITH chosen AS (SELECT 'multiclass' AS use_case),
-- include flow_columns
-- include stored_cells
findings AS (
    SELECT feature, kind, position, avg(box_cox) AS mean, stddev_samp(box_cox) AS sd,
           CASE WHEN kind = 'categorical' THEN count(DISTINCT text)::INT END AS n_categories,
           nullif(corr(coalesce(code, box_cox), label), 'NaN') AS label_r,
           CASE WHEN count(DISTINCT [coalesce(code, number)]) = 1 THEN 'constant'
                WHEN abs(label_r) <= 0.05 THEN 'weak' END AS drop_reason
    FROM cells
    GROUP BY feature, kind, position
),
written AS (SELECT count(*) AS n_rows FROM fitted)
-- include fit_report
