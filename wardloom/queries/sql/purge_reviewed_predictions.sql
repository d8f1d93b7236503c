-- The predictions that remain after the purge.
WITH
-- include answered_predictions
remaining AS (SELECT * FROM answered JOIN feedback USING (use_case) WHERE answer IS NULL OR NOT due)
SELECT use_case, uid, prediction, confirmed FROM remaining
