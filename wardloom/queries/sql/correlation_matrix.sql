-- The correlation of every two executable features after Box-Cox.
WITH
-- include executable_cells
matrix AS (SELECT feature_a, feature_b, n, r, collinear FROM feature_pairs)
SELECT * FROM matrix
