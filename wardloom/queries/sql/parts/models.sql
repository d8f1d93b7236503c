recipes AS (
    SELECT use_case, data_version, list_filter(factors, lambda f: f.kind IN ('numeric', 'categorical')) AS recipe
    FROM dataset_versions
    WHERE factors IS NOT NULL
),
scorable AS (
    SELECT use_case, model_name, data_version, coefficients, recipe
    FROM model_registry JOIN recipes USING (use_case, data_version)
    WHERE len(coefficients) >= 2
      AND len(coefficients) = len(list_filter(coefficients, lambda c:
              c.class_id IS NOT NULL AND isfinite(c.intercept) AND len(c.weights) = len(recipe)
              AND len(list_filter(c.weights, lambda w: isfinite(w))) = len(recipe)))
),
in_use AS (
    SELECT * FROM model_registry WHERE in_use
    QUALIFY row_number() OVER (PARTITION BY use_case ORDER BY data_version DESC, model_name) = 1
),
active AS (SELECT * FROM scorable SEMI JOIN in_use USING (use_case, model_name, data_version)),
