-- Submissions per use case by their answer.
SELECT use_case, count(*) FILTER (verdict = 'correct') AS n_correct,
       count(*) FILTER (verdict = 'incorrect') AS n_incorrect,
       count(*) - n_correct - n_incorrect AS n_other, count(*) AS n_total
FROM (SELECT DISTINCT verdict_id, use_case, verdict FROM verdicts)
GROUP BY use_case
