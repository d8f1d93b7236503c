-- Kind, missing and distinct values of each raw column.
WITH columns AS (
    SELECT 'connections' AS table_name, * FROM (DESCRIBE connections)
    UNION ALL SELECT 'executables', * FROM (DESCRIBE executables)
    UNION ALL SELECT 'url_scans', * FROM (DESCRIBE url_scans)
),
texts AS (
    SELECT 'connections' AS table_name, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM connections
    UNION ALL BY NAME SELECT 'executables' AS table_name, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM executables
    UNION ALL BY NAME SELECT 'url_scans' AS table_name, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM url_scans
),
cells AS (
    SELECT table_name, column_name, if(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
           CASE WHEN column_type <> 'DOUBLE' THEN text
                WHEN isfinite(try_cast(text AS DOUBLE)) THEN (text::DOUBLE + 0.0)::VARCHAR END AS value
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    JOIN columns USING (table_name, column_name)
)
SELECT table_name, column_name, kind, count(*) - count(value) AS n_missing,
       count(DISTINCT value) + (n_missing > 0)::INT AS n_distinct, n_distinct = 1 AS is_constant
FROM cells
GROUP BY table_name, column_name, kind
