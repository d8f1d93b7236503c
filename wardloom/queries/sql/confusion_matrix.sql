-- Reviewed predictions by true and predicted label, empty cells included.
WITH
-- include reviewed_pairs
grid AS (
    SELECT use_case, a.class_id AS outcome, b.class_id AS prediction FROM classes a JOIN classes b USING (use_case)
)
SELECT use_case, outcome AS true_label, prediction AS predicted_label, count(uid) AS n
FROM grid LEFT JOIN pairs USING (use_case, outcome, prediction)
GROUP BY use_case, outcome, prediction
