-- Each detection with the drawn box that it claims.
WITH
-- include matched_boxes
hits AS (
    SELECT uid, detection_no, class_id, drawn_no, iou,
           bool_or(hit AND iou_percent = 50) AS hit50, bool_or(hit AND iou_percent = 75) AS hit75
    FROM matched
    GROUP BY uid, detection_no, class_id, drawn_no, iou
)
SELECT * FROM hits
