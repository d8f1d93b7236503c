payloads AS (
    SELECT *, CASE WHEN json_valid(features) THEN CASE WHEN json_type(features) = 'OBJECT' THEN features END END AS body
    FROM feature_store
),
