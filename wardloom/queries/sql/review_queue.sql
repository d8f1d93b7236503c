-- The predicted records without a label, oldest first.
SELECT use_case, uid, row_number() OVER (PARTITION BY use_case ORDER BY stored_at NULLS LAST, uid) AS queue_position,
       prediction, features
FROM feature_store JOIN predictions USING (use_case, uid)
WHERE outcome IS NULL OR (outcome = 2 AND use_case <> 'multiclass')
