opened AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body,
           CASE WHEN json_type(body, '$.uid') = 'VARCHAR' THEN nullif(body ->> '$.uid', '') END AS uid,
           CASE WHEN json_type(body, '$.image') = 'VARCHAR'
                 AND regexp_full_match(body ->> '$.image', '[A-Za-z0-9+/]+={0,2}')
                 AND length(body ->> '$.image') % 4 = 0 THEN body ->> '$.image' END AS image
    FROM messages
),
readable AS (SELECT * FROM opened WHERE uid IS NOT NULL),
