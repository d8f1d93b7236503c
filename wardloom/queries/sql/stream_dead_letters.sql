-- The unusable messages with their reasons.
WITH
-- include models
-- include opened_messages
records AS (SELECT * FROM opened LEFT JOIN active USING (use_case)),
-- include sent_inputs
checked AS (
    SELECT *, CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN uid IS NULL THEN 'no_uid'
        WHEN topic = 'prepared' AND recipe IS NULL THEN 'no_model'
        WHEN topic = 'prepared' AND list_count(inputs) < len(inputs) THEN 'missing_input'
        WHEN topic = 'image' AND image IS NULL THEN 'bad_image'
    END AS reason
    FROM prepared
)
SELECT message_id, use_case, topic, reason, payload FROM checked WHERE reason IS NOT NULL
