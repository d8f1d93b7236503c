-- Average precision per class and overlap threshold.
WITH
-- include average_precision
by_class AS (SELECT * FROM average_precision)
SELECT * FROM by_class
