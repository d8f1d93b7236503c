first_verdicts AS (
    SELECT * FROM verdicts WHERE use_case = 'detection' AND verdict IN ('correct', 'incorrect')
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY reviewed_at, verdict_id) = 1
),
