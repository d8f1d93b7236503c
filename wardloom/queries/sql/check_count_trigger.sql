-- Whether the number of predictions calls for retraining.
WITH counts AS (
    SELECT use_case,
           (SELECT count(*) FROM predictions p WHERE p.use_case = u.use_case) AS n_predictions,
           (SELECT count(*) FROM dataset_versions v WHERE v.use_case = u.use_case) AS n_versions
    FROM unnest(['intrusion', 'malware', 'phishing']) u(use_case)
)
SELECT *,
       CASE WHEN n_versions = 0 THEN 'no_version'
            WHEN n_predictions > 0 AND n_predictions % 5 = 0 THEN 'count' END AS reason,
       reason IS NOT NULL AS retrain
FROM counts
