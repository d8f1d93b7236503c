-- Each connection's probability of being an attack under the active model.
WITH
-- include models
binary_model AS (
    SELECT recipe, list_filter(coefficients, lambda c: c.class_id IN (0, 1)) AS both_classes
    FROM active
    WHERE use_case = 'intrusion' AND len(both_classes) = 2
),
records AS (
    SELECT line_id, to_json(connections) AS body, recipe, both_classes AS coefficients
    FROM connections LEFT JOIN binary_model ON true
),
-- include recipe_inputs
-- include linear_scores
odds AS (SELECT line_id, recipe, 1 / (1 + exp(if(prediction = 0, margin, -margin))) AS p FROM scored)
SELECT line_id,
       CASE WHEN recipe IS NULL THEN 'no_model' WHEN p IS NULL THEN 'missing_input' ELSE 'scored' END AS status,
       if(p < 1e-12, 0, p) AS probability, (p > 0.5)::INT AS prediction
FROM odds
