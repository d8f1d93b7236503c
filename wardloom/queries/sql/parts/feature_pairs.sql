-- Needs `cells`.
feature_pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.box_cox + b.box_cox) AS n,
           nullif(corr(a.box_cox, b.box_cox), 'NaN') AS r, coalesce(abs(r) > 0.6, false) AS collinear
    FROM cells a JOIN cells b ON a.line_id = b.line_id AND a.position < b.position
    GROUP BY a.feature, b.feature
),
collinear AS (SELECT DISTINCT feature_a AS feature FROM feature_pairs WHERE collinear),
