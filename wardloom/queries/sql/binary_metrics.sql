-- Accuracy and the scores of class 1 for each binary use case.
WITH
-- include reviewed_pairs
counts AS (
    SELECT use_case, count(uid) AS n,
           count(*) FILTER (outcome = 1 AND prediction = 1) AS tp,
           count(*) FILTER (outcome <> 1 AND prediction = 1) AS fp,
           count(*) FILTER (outcome = 1 AND prediction <> 1) AS fn,
           coalesce(avg((outcome = prediction)::INT), 0) AS accuracy
    FROM unnest(['intrusion', 'malware', 'phishing']) use_cases(use_case) LEFT JOIN pairs USING (use_case)
    GROUP BY use_case
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM counts
