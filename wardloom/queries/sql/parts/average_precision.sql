-- include matched_boxes
curve AS (
    SELECT class_id, iou_percent, count(*) OVER so_far AS seen, sum(hit::INT) OVER so_far AS hits
    FROM matched
    WINDOW so_far AS (PARTITION BY class_id, iou_percent ORDER BY confidence DESC, uid, detection_no)
),
recall_levels AS (
    SELECT class_id, iou_percent, n_true, k, coalesce(max(seen), 0) AS seen, coalesce(max(hits), 0) AS hits,
           coalesce(max(hits / seen) FILTER (100 * hits >= k * n_true), 0) AS best_precision
    FROM (SELECT class_id, count(*) AS n_true FROM truths GROUP BY class_id)
    CROSS JOIN thresholds
    CROSS JOIN range(101) levels(k)
    LEFT JOIN curve USING (class_id, iou_percent)
    GROUP BY class_id, iou_percent, n_true, k
),
average_precision AS (
    SELECT class_id, iou_percent, n_true, max(seen) AS n_detections, max(hits)::BIGINT AS n_hits,
           avg(best_precision) AS ap
    FROM recall_levels
    GROUP BY class_id, iou_percent, n_true
),
