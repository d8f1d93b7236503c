-- The two nearest labelled flows of each unlabelled one, by comparing every pair.
WITH
-- include models
-- include payloads
records AS (SELECT * FROM payloads JOIN active USING (use_case) WHERE use_case = 'multiclass'),
-- include recipe_inputs
points AS (
    SELECT uid, outcome, list_filter(inputs, lambda x: x IS NOT NULL) AS point
    FROM prepared WHERE len(point) = len(inputs)
),
nearest AS (
    SELECT q.uid, min({distance: list_distance(q.point, e.point), uid: e.uid, outcome: e.outcome}, 2) AS two
    FROM points q, points e
    WHERE q.outcome IS NULL AND e.outcome IS NOT NULL
    GROUP BY q.uid
)
SELECT uid, two[1].uid AS first_uid, two[2].uid AS second_uid, two[1].distance AS first_distance,
       two[2].distance AS second_distance, least(two[1].outcome, two[2].outcome) AS prediction
FROM nearest
WHERE len(two) = 2
