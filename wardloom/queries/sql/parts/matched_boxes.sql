evaluated AS (SELECT * FROM images WHERE drawn IS NOT NULL AND detected IS NOT NULL),
listed_boxes AS (
    SELECT uid, 'drawn' AS origin, generate_subscripts(drawn, 1)::INT AS no, unnest(drawn, max_depth := 2),
           1.0 AS confidence
    FROM evaluated
    UNION ALL BY NAME
    SELECT uid, 'detected' AS origin, generate_subscripts(detected, 1)::INT AS no, unnest(detected, max_depth := 2)
    FROM evaluated
),
boxes AS (
    SELECT uid, origin, no, class_id, confidence, abs(x2 - x1) * abs(y2 - y1) AS area,
           least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS north, greatest(y1, y2) AS south
    FROM listed_boxes
    WHERE class_id IS NOT NULL AND isfinite(confidence + x1 + y1 + x2 + y2)
),
truths AS (SELECT * FROM boxes WHERE origin = 'drawn'),
overlapping AS (
    SELECT d.uid, d.no AS detection_no, d.class_id, d.confidence, t.no AS truth_no,
           greatest(least(d.east, t.east) - greatest(d.west, t.west), 0)
               * greatest(least(d.south, t.south) - greatest(d.north, t.north), 0) AS shared,
           coalesce(shared / nullif(d.area + t.area - shared, 0), 0) AS iou
    FROM boxes d LEFT JOIN truths t USING (uid, class_id)
    WHERE d.origin = 'detected'
),
claims AS (
    SELECT *, CASE WHEN iou > 0 THEN truth_no END AS drawn_no FROM overlapping
    QUALIFY row_number() OVER (PARTITION BY uid, detection_no ORDER BY iou DESC, truth_no) = 1
),
thresholds AS (SELECT range::INT AS iou_percent FROM range(50, 100, 5)),
matched AS (
    SELECT *, iou >= iou_percent / 100 AND 1 = row_number() OVER (
        PARTITION BY uid, drawn_no, iou_percent, iou >= iou_percent / 100 ORDER BY confidence DESC, detection_no
    ) AS hit
    FROM claims, thresholds
),
