-- The outcomes of pictures that have boxes but no prediction yet.
WITH
-- include counted_boxes
recorded AS (SELECT uid FROM predictions WHERE use_case = 'detection')
SELECT uid, n_boxes, (n_boxes > 0)::INT AS prediction, 2 AS confirmed
FROM counted_boxes ANTI JOIN recorded USING (uid)
WHERE detected IS NOT NULL
