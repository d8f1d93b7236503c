-- Each stored linear model's accuracy on the labelled records.
WITH
-- include models
-- include labelled
-- include payloads
examples AS (SELECT * FROM payloads SEMI JOIN labelled USING (use_case, uid)),
records AS (SELECT * FROM scorable LEFT JOIN examples USING (use_case)),
-- include recipe_inputs
-- include linear_scores
tallies AS (
    SELECT use_case, model_name, data_version, count(prediction + outcome) AS n_scored,
           count(uid) - n_scored AS n_skipped,
           count(*) FILTER (prediction = outcome) AS n_correct, coalesce(n_correct / nullif(n_scored, 0), 0) AS accuracy
    FROM scored
    GROUP BY use_case, model_name, data_version
)
SELECT *,
       row_number() OVER (PARTITION BY use_case ORDER BY accuracy DESC, data_version DESC, model_name)::INT
           AS model_rank
FROM tallies
