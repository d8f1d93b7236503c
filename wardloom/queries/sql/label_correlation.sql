-- Each web page feature's correlation with the label.
WITH
-- include url_scan_cells
correlations AS (
    SELECT feature, count(number) AS n, nullif(corr(number, label), 'NaN') AS r FROM cells GROUP BY feature
)
SELECT *, coalesce(abs(r) > 0.1, false) AS selected FROM correlations
