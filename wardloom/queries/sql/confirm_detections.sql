-- Every detection after the verdicts.
WITH
-- include first_detection_verdicts
detections AS (
    SELECT uid, prediction, coalesce(confirmed, 2) AS confirmed FROM predictions WHERE use_case = 'detection'
)
SELECT d.uid, prediction,
       CASE verdict WHEN 'correct' THEN prediction WHEN 'incorrect' THEN 1 - prediction ELSE confirmed END AS confirmed,
       verdict_id
FROM detections d LEFT JOIN first_verdicts v ON d.uid = v.uid AND confirmed = 2 AND prediction IN (0, 1)
