-- Precision, recall, F1 and support per class.
WITH
-- include class_report
report AS (SELECT * FROM class_report)
SELECT * FROM report
