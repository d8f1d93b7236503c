source AS (SELECT * EXCLUDE (outcome), if(outcome = 'normal.', 0, 1) AS label FROM connections),
-- include raw_cells
