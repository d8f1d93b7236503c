-- The earliest registry row of each model name.
SELECT use_case, model_name, data_version, accuracy, f1, train_time, test_time,
       count(*) OVER (PARTITION BY use_case, model_name) AS n_results
FROM model_registry
QUALIFY row_number() OVER (PARTITION BY use_case, model_name ORDER BY created_at NULLS LAST, data_version) = 1
