-- The number of rows in each use case's tables.
WITH stored AS (
    SELECT use_case, 'features' AS table_kind,
           outcome IS NULL OR (outcome = 2 AND use_case <> 'multiclass') AS unlabelled
    FROM feature_store
    UNION ALL SELECT use_case, 'predictions', false FROM predictions
    UNION ALL SELECT use_case, 'versions', false FROM dataset_versions
    UNION ALL SELECT use_case, 'registry', false FROM model_registry
)
SELECT use_case, table_kind, count(unlabelled) AS n_rows,
       CASE WHEN table_kind = 'features' THEN count(*) FILTER (unlabelled) END AS n_unlabelled
FROM unnest(['intrusion', 'malware', 'phishing', 'multiclass', 'detection']) use_cases(use_case)
JOIN unnest(['features', 'predictions', 'versions', 'registry']) kinds(table_kind)
  ON use_case <> 'detection' OR table_kind <> 'features'
LEFT JOIN stored USING (use_case, table_kind)
GROUP BY use_case, table_kind
