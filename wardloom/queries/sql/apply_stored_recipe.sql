-- Every stored record's inputs under its use case's newest recipe.
WITH
-- include models
-- include payloads
newest AS (SELECT use_case, max(data_version) AS data_version FROM dataset_versions GROUP BY use_case),
records AS (SELECT * FROM payloads JOIN newest USING (use_case) JOIN recipes USING (use_case, data_version)),
-- include recipe_inputs
applied AS (SELECT use_case, uid, data_version, inputs FROM prepared)
SELECT *, (len(inputs) - list_count(inputs))::INT AS n_missing FROM applied
