-- include reviewed_pairs
class_report AS (
    SELECT use_case, class_id,
           count(*) FILTER (outcome = class_id) AS support,
           count(*) FILTER (prediction = class_id) AS n_predicted,
           count(*) FILTER (outcome = class_id AND prediction = class_id) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
           coalesce(n_correct / nullif(support, 0), 0) AS recall_score,
           2 * n_correct / (support + n_predicted) AS f1
    FROM classes JOIN pairs USING (use_case)
    GROUP BY use_case, class_id
),
