-- Gaussian naive Bayes log odds of the complete, unlabelled phishing records.
WITH
-- include payloads
cells AS (
    SELECT uid, outcome, column_name AS feature,
           CASE WHEN json_type(body, feature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> feature)::DOUBLE END AS x
    FROM payloads, (DESCRIBE SELECT * EXCLUDE (line_id, url, status) FROM url_scans)
    WHERE use_case = 'phishing'
),
complete AS (SELECT * FROM cells QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY uid)),
kept AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS sd FROM complete WHERE outcome IN (0, 1)
    GROUP BY feature
    HAVING abs(nullif(corr(x, outcome), 'NaN')) > 0.1
),
scaled AS (SELECT uid, outcome, feature, (x - mean) / sd AS z FROM complete JOIN kept USING (feature)),
training AS (SELECT * FROM scaled WHERE outcome IN (0, 1)),
gaussians AS (
    SELECT outcome AS class_id, feature, count(*) AS n, avg(z) AS mean,
           var_pop(z) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(z) AS v FROM training GROUP BY feature)) AS variance
    FROM training
    GROUP BY outcome, feature
),
scores AS (
    SELECT uid, class_id, ln(max(n)) - sum(ln(2 * pi() * variance) + (z - mean) ^ 2 / variance) / 2 AS score
    FROM scaled JOIN gaussians USING (feature)
    WHERE coalesce(outcome, 2) = 2
    GROUP BY uid, class_id
)
SELECT uid, sum(if(class_id = 1, score, -score)) AS log_odds, (log_odds > 0)::INT AS prediction FROM scores GROUP BY uid
