-- Labelled records per class.
WITH
-- include labelled
counts AS (SELECT use_case, outcome, count(*) AS n_rows FROM labelled GROUP BY use_case, outcome)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY use_case) AS class_share,
       row_number() OVER (PARTITION BY use_case ORDER BY n_rows DESC, outcome)::INT AS class_rank
FROM counts
