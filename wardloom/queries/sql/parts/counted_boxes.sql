counted_boxes AS (
    SELECT *, len(list_filter(detected, lambda b:
        b.class_id IS NOT NULL AND isfinite(b.confidence + b.x1 + b.y1 + b.x2 + b.y2)))::INT AS n_boxes
    FROM images
),
