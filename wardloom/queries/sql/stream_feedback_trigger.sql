-- The retraining signals, found by walking through the reviews one at a time.
WITH RECURSIVE firsts AS (
    SELECT use_case, min(verdict_id) AS verdict_id, arg_min(verdict = 'incorrect', verdict_id)::INT AS is_wrong
    FROM verdicts SEMI JOIN predictions USING (use_case, uid)
    WHERE verdict IN ('correct', 'incorrect')
    GROUP BY use_case, uid
),
reviews AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY use_case ORDER BY verdict_id) AS step FROM firsts),
walk AS (
    SELECT use_case, step, verdict_id, 1 AS n_reviewed, is_wrong AS n_wrong, false AS fired FROM reviews WHERE step = 1
    UNION ALL
    SELECT r.use_case, r.step, r.verdict_id,
           if(w.fired, 0, w.n_reviewed) + 1 AS reviewed, if(w.fired, 0, w.n_wrong) + r.is_wrong AS wrong,
           reviewed >= if(r.use_case = 'detection', 4, 10) OR wrong >= 3
    FROM walk w JOIN reviews r ON r.use_case = w.use_case AND r.step = w.step + 1
)
SELECT use_case, row_number() OVER (PARTITION BY use_case ORDER BY step) AS signal_no, verdict_id, n_reviewed, n_wrong
FROM walk
WHERE fired
