-- Needs `chosen` with a `use_case`, and `columns` with its features.
-- include payloads
fitted AS (
    SELECT * FROM payloads SEMI JOIN chosen USING (use_case)
    WHERE body IS NOT NULL AND outcome IS NOT NULL AND (use_case = 'multiclass' OR outcome <> 2)
),
typed AS (
    SELECT uid AS line_id, outcome AS label, feature, kind, position,
           CASE WHEN kind = 'categorical' AND json_type(body, feature) = 'VARCHAR' THEN body ->> feature END AS text,
           CASE WHEN kind = 'numeric' AND json_type(body, feature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(body ->> feature AS DOUBLE)) THEN (body ->> feature)::DOUBLE END AS number
    FROM columns LEFT JOIN fitted ON true
),
cells AS (
    SELECT *, CASE WHEN number >= 0 THEN 2 * (sqrt(number) - 1) END AS box_cox,
           CASE WHEN kind = 'categorical' THEN dense_rank() OVER (PARTITION BY feature ORDER BY text) - 1 END AS code
    FROM typed
),
next_version AS (
    SELECT coalesce(max(data_version), 0) + 1 AS data_version FROM dataset_versions SEMI JOIN chosen USING (use_case)
),
