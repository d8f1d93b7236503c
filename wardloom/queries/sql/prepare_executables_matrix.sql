-- Complete, labelled executables as z-scores of their varying, non-collinear features.
WITH
-- include executable_cells
kept AS (
    SELECT position, avg(box_cox) AS mean, stddev_samp(box_cox) AS sd FROM cells ANTI JOIN collinear USING (feature)
    GROUP BY position
    HAVING min(box_cox) < max(box_cox)
)
SELECT line_id, label, list((box_cox - mean) / sd ORDER BY position) AS inputs
FROM cells JOIN kept USING (position)
WHERE label IS NOT NULL
GROUP BY line_id, label
HAVING count(box_cox) = count(*)
