-- The features that the prepared matrices leave out, with the first reason that applies.
WITH of_connections AS (
WITH
-- include connection_cells
prepared AS (
    SELECT *, if(kind = 'numeric', box_cox, dense_rank() OVER (PARTITION BY feature ORDER BY text)) AS x FROM cells
)
SELECT 'connections' AS table_name, feature,
       CASE WHEN count(x) < count(*) THEN 'incomplete'
            WHEN count(DISTINCT x) < 2 THEN 'constant'
            WHEN abs(corr(x, label)) <= 0.05 THEN 'weak' END AS drop_reason
FROM prepared
GROUP BY feature
),
of_executables AS (
WITH
-- include executable_cells
marked AS (SELECT *, feature IN (SELECT feature FROM collinear) AS is_collinear FROM cells)
SELECT 'executables', feature,
       CASE WHEN count(DISTINCT box_cox) < 2 THEN 'constant' WHEN bool_or(is_collinear) THEN 'collinear' END
FROM marked
GROUP BY feature
),
of_url_scans AS (
WITH
-- include url_scan_cells
measured AS (
    SELECT feature, count(DISTINCT number) AS n_values, nullif(corr(number, label), 'NaN') AS r
    FROM cells
    GROUP BY feature
)
SELECT 'url_scans', feature, CASE WHEN n_values < 2 THEN 'constant' WHEN coalesce(abs(r), 0) <= 0.1 THEN 'weak' END
FROM measured
)
SELECT * FROM (FROM of_connections UNION ALL FROM of_executables UNION ALL FROM of_url_scans)
WHERE drop_reason IS NOT NULL
