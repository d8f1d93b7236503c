-- Every record's label after the verdicts.
WITH
-- include labelled
proposals AS (
    SELECT use_case, uid, verdict_id, reviewed_at, CASE
        WHEN verdict = 'correct' THEN prediction
        WHEN verdict = 'incorrect' THEN if(use_case = 'multiclass', corrected_label, 1 - prediction)
    END AS proposal
    FROM verdicts JOIN predictions USING (use_case, uid) ANTI JOIN labelled USING (use_case, uid)
),
winners AS (
    SELECT * FROM proposals WHERE proposal BETWEEN 0 AND if(use_case = 'multiclass', 9, 1)
    QUALIFY row_number() OVER (PARTITION BY use_case, uid ORDER BY reviewed_at, verdict_id) = 1
)
SELECT use_case, uid, coalesce(labelled.outcome, proposal) AS outcome, verdict_id
FROM feature_store LEFT JOIN labelled USING (use_case, uid) LEFT JOIN winners USING (use_case, uid)
