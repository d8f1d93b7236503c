-- The approved uploads that join the training split.
WITH
-- include first_detection_verdicts
-- include uploads
approved AS (SELECT uid FROM first_verdicts SEMI JOIN predictions USING (use_case, uid) WHERE verdict = 'correct')
SELECT uid, uid || '.jpg' AS image_name, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       CASE WHEN n_boxes > 0 THEN uid || '.txt' END AS label_name, n_boxes
FROM approved JOIN uploads USING (uid)
