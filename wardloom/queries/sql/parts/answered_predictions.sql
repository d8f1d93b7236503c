-- include labelled
answered AS (
    SELECT use_case, uid, prediction, confirmed,
           CASE WHEN use_case = 'detection' THEN nullif(confirmed, 2) ELSE outcome END AS answer
    FROM predictions LEFT JOIN labelled USING (use_case, uid)
),
feedback AS (
    SELECT use_case, count(*) AS n_predictions, count(answer) AS n_reviewed,
           count(*) FILTER (prediction <> answer) AS n_wrong,
           n_reviewed >= if(use_case = 'detection', 4, 10) OR n_wrong > 2 AS due
    FROM answered
    GROUP BY use_case
),
