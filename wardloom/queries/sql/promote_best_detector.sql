-- The detectors' registry rows before and after promotion.
WITH detectors AS (SELECT * FROM model_registry WHERE use_case = 'detection'),
best AS (SELECT * FROM detectors WHERE isfinite(map50) ORDER BY map50 DESC, data_version DESC, model_name LIMIT 1)
SELECT m.model_name, m.data_version,
       coalesce(m.model_name = best.model_name AND m.data_version = best.data_version, false) AS is_best,
       coalesce(m.in_use, false) AS was_in_use,
       if(best.map50 >= 0.15, is_best, was_in_use) AS in_use
FROM detectors m LEFT JOIN best ON true
