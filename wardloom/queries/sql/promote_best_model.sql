-- The tabular registry rows before and after promotion.
WITH suffixes(use_case, suffix) AS (
    VALUES ('intrusion', 'id'), ('malware', 'md'), ('phishing', 'phd'), ('multiclass', 'cyd')
),
newest AS (SELECT * FROM model_registry QUALIFY data_version = max(data_version) OVER (PARTITION BY use_case)),
best AS (
    SELECT * FROM newest WHERE isfinite(accuracy)
    QUALIFY row_number() OVER (PARTITION BY use_case ORDER BY accuracy DESC, model_name) = 1
),
decided AS (
    SELECT use_case, m.model_name, m.data_version,
           coalesce(m.model_name = best.model_name AND m.data_version = best.data_version, false) AS is_best,
           coalesce(m.in_use, false) AS was_in_use,
           if(best.accuracy >= 0.85, is_best, was_in_use) AS in_use
    FROM model_registry m LEFT JOIN best USING (use_case)
)
SELECT decided.*, CASE WHEN in_use THEN model_name || '-version' || data_version || '-' || suffix END AS serving_name
FROM decided JOIN suffixes USING (use_case)
