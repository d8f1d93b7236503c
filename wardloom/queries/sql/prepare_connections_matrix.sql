-- Connections as z-scores and codes of their complete, varying and label-related features.
WITH
-- include connection_cells
prepared AS (
    SELECT line_id, label, position,
           CASE WHEN kind = 'categorical' THEN dense_rank() OVER (PARTITION BY feature ORDER BY text) - 1
                ELSE (box_cox - avg(box_cox) OVER whole) / nullif(stddev_samp(box_cox) OVER whole, 0) END AS x
    FROM cells
    WINDOW whole AS (PARTITION BY feature)
),
kept AS (
    SELECT position FROM prepared
    GROUP BY position
    HAVING count(x) = count(*) AND min(x) < max(x) AND NOT coalesce(abs(corr(x, label)) <= 0.05, false)
)
SELECT line_id, label, list(x ORDER BY position) AS inputs
FROM prepared JOIN kept USING (position) GROUP BY line_id, label
