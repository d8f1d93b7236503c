-- Labelled web page records as z-scores of their label-related features.
WITH
-- include url_scan_cells
kept AS (
    SELECT position, avg(number) AS mean, stddev_samp(number) AS sd FROM cells
    GROUP BY position
    HAVING abs(nullif(corr(number, label), 'NaN')) > 0.1
)
SELECT line_id, label, list((number - mean) / sd ORDER BY position) AS inputs
FROM cells JOIN kept USING (position)
GROUP BY line_id, label
