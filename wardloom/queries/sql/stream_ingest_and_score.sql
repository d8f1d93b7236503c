-- Each newly stored raw record with its prediction.
WITH
-- include models
-- include opened_messages
new AS (
    SELECT * FROM readable ANTI JOIN feature_store USING (use_case, uid) WHERE topic = 'raw'
    QUALIFY message_id = min(message_id) OVER (PARTITION BY use_case, uid)
),
records AS (SELECT * FROM new LEFT JOIN active USING (use_case)),
-- include recipe_inputs
-- include linear_scores
explained AS (
    SELECT *,
           CASE WHEN recipe IS NULL THEN 'no_model'
                WHEN prediction IS NULL THEN 'missing_input' ELSE 'scored' END AS status
    FROM scored
)
SELECT use_case, uid, message_id, status, prediction, margin FROM explained
