-- The new predictions from prepared messages.
WITH
-- include models
-- include opened_messages
records AS (SELECT * FROM readable JOIN active USING (use_case) WHERE topic = 'prepared'),
-- include sent_inputs
-- include linear_scores
new AS (SELECT * FROM scored ANTI JOIN predictions USING (use_case, uid) WHERE scored.prediction IS NOT NULL)
SELECT use_case, uid, message_id, model_name, data_version, prediction, margin
FROM new
QUALIFY message_id = min(message_id) OVER (PARTITION BY use_case, uid)
