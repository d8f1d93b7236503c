-- The detector's mean average precision, and whether it would be promoted.
WITH
-- include average_precision
means AS (
    SELECT coalesce(avg(ap) FILTER (iou_percent = 50), 0) AS map50,
           coalesce(avg(ap) FILTER (iou_percent = 75), 0) AS map75,
           coalesce(avg(ap), 0) AS map50_95
    FROM average_precision
)
SELECT 'detector' AS model_name,
       (SELECT coalesce(max(data_version), 0) + 1 FROM dataset_versions WHERE use_case = 'detection') AS data_version,
       (SELECT count(*) FROM evaluated) AS n_images, map50, map75, map50_95, map50 >= 0.15 AS passes_gate,
       passes_gate AND NOT EXISTS (
           FROM model_registry r WHERE use_case = 'detection' AND isfinite(r.map50) AND r.map50 > means.map50
       ) AS would_promote
FROM means
