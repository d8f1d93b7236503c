-- Needs `source` with `line_id`, `label` and the features.
columns AS (
    SELECT column_name AS feature, if(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
           row_number() OVER () AS position
    FROM (DESCRIBE SELECT * EXCLUDE (line_id, label) FROM source)
),
cells AS (
    SELECT line_id, label, feature, kind, position, text,
           CASE WHEN kind = 'numeric' AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS number,
           CASE WHEN number >= 0 THEN 2 * (sqrt(number) - 1) END AS box_cox
    FROM (SELECT line_id, label, COLUMNS(* EXCLUDE (line_id, label))::VARCHAR FROM source)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (line_id, label))))
    JOIN columns USING (feature)
),
