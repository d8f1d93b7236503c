labelled AS (
    SELECT * FROM feature_store WHERE outcome IS NOT NULL AND (use_case = 'multiclass' OR outcome <> 2)
),
