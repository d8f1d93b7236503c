-- Raw records per spelling of their target.
WITH targets AS (
    SELECT 'connections' AS table_name, outcome AS target FROM connections
    UNION ALL SELECT 'executables', legitimate::VARCHAR FROM executables
    UNION ALL SELECT 'url_scans', status FROM url_scans
),
counts AS (
    SELECT table_name, target, count(*) AS n_rows FROM targets GROUP BY table_name, target
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY table_name) AS class_share,
       row_number() OVER (PARTITION BY table_name ORDER BY n_rows DESC, target NULLS FIRST)::INT AS class_rank
FROM counts
