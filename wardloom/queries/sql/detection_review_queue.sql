-- The unreviewed detections that have a picture, in upload order.
WITH
-- include uploads
unreviewed AS (SELECT uid, prediction FROM predictions WHERE use_case = 'detection' AND coalesce(confirmed, 2) = 2)
SELECT uid, row_number() OVER (ORDER BY message_id) AS queue_position, prediction, sha256(content) AS sha256, n_boxes
FROM unreviewed JOIN uploads USING (uid)
