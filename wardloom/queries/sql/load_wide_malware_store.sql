-- The raw values of the non-collinear executable features, with gapless uids.
WITH
-- include executable_cells
kept AS (
    SELECT line_id, list(number ORDER BY position) AS raw_values FROM cells ANTI JOIN collinear USING (feature)
    GROUP BY line_id
)
SELECT row_number() OVER (ORDER BY line_id) AS uid, legitimate AS outcome, raw_values
FROM executables JOIN kept USING (line_id)
