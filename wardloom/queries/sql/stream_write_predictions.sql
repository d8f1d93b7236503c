-- What becomes of each model reply.
WITH
-- include opened_messages
numbers AS (
    SELECT *, CASE WHEN uid IS NOT NULL AND json_type(body, '$.predictions[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN (body ->> '$.predictions[0]')::DOUBLE END AS number
    FROM opened
    WHERE topic = 'reply'
),
replies AS (
    SELECT message_id, use_case, uid, CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS prediction
    FROM numbers
),
checked AS (
    SELECT *, CASE
        WHEN prediction IS NULL THEN 'malformed'
        WHEN use_case <> 'multiclass' AND prediction NOT IN (0, 1, 2) THEN 'out_of_range'
        WHEN NOT EXISTS (FROM feature_store s WHERE s.use_case = r.use_case AND s.uid = r.uid) THEN 'orphan'
        WHEN EXISTS (FROM predictions p WHERE p.use_case = r.use_case AND p.uid = r.uid) THEN 'duplicate'
    END AS refusal
    FROM replies r
)
SELECT * EXCLUDE (refusal), coalesce(
    refusal, if(message_id = min(message_id) OVER (PARTITION BY use_case, uid, refusal), 'accepted', 'duplicate')
) AS status
FROM checked
