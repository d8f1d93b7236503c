-- The reviewed predictions that differ from their label.
WITH
-- include reviewed_pairs
wrong AS (SELECT * FROM pairs WHERE prediction <> outcome)
SELECT * FROM wrong
