-- Whether reviewed and wrong predictions call for retraining.
WITH
-- include answered_predictions
counts AS (
    SELECT use_case, coalesce(n_predictions, 0) AS n_predictions, coalesce(n_reviewed, 0) AS n_reviewed,
           coalesce(n_wrong, 0) AS n_wrong,
           (SELECT count(*) FROM dataset_versions v WHERE v.use_case = u.use_case) AS n_versions,
           coalesce(due, false) AS purge_due
    FROM unnest(['intrusion', 'malware', 'phishing', 'multiclass', 'detection']) u(use_case)
    LEFT JOIN feedback USING (use_case)
)
SELECT *, purge_due OR n_versions = 0 AS retrain FROM counts
