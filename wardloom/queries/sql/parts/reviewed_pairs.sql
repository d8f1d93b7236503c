-- include labelled
pairs AS (
    SELECT use_case, uid, outcome, prediction, features
    FROM labelled JOIN predictions USING (use_case, uid)
    WHERE prediction IS NOT NULL
),
classes AS (
    SELECT use_case, outcome AS class_id FROM pairs UNION SELECT use_case, prediction FROM pairs
),
