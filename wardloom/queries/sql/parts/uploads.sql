-- include opened_messages
-- include counted_boxes
uploads AS (
    SELECT uid, min(message_id) AS message_id, from_base64(arg_min(image, message_id)) AS content,
           coalesce(max(n_boxes) FILTER (width > 0 AND height > 0), 0) AS n_boxes
    FROM readable LEFT JOIN counted_boxes USING (uid)
    WHERE topic = 'image' AND image IS NOT NULL
    GROUP BY uid
),
