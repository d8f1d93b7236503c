-- Accuracy, macro means and support-weighted F1 per use case.
WITH
-- include class_report
summary AS (
    SELECT use_case, sum(support)::BIGINT AS n, count(*)::INT AS n_classes, sum(n_correct) / n AS accuracy,
           avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall, avg(f1) AS macro_f1,
           sum(f1 * support) / n AS weighted_f1
    FROM class_report
    GROUP BY use_case
)
SELECT * FROM summary
