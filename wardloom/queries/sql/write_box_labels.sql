-- The label lines of the hand-drawn boxes.
WITH annotated AS (
    SELECT uid || '.txt' AS label_name, width, height,
           list_filter(drawn, lambda b: b.class_id::BIGINT + b.x1 + b.y1 + b.x2 + b.y2 IS NOT NULL) AS boxes
    FROM images
    WHERE drawn IS NOT NULL AND width > 0 AND height > 0
),
lines AS (SELECT *, generate_subscripts(boxes, 1)::INT AS line_no, unnest(boxes, max_depth := 2) FROM annotated)
SELECT label_name, line_no, class_id,
       (x1::DOUBLE + x2) / 2 / width AS x_center, (y1::DOUBLE + y2) / 2 / height AS y_center,
       abs(x2::DOUBLE - x1) / width AS box_width, abs(y2::DOUBLE - y1) / height AS box_height
FROM lines
UNION ALL
SELECT label_name, 1, 1, 0, 0, 0, 0 FROM annotated WHERE len(boxes) = 0
