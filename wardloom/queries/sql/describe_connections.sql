-- Summary statistics of each numeric connection feature.
WITH
-- include connection_cells
numbers AS (SELECT feature, number FROM cells WHERE kind = 'numeric')
SELECT feature, count(number) AS n, avg(number) AS mean, stddev_samp(number) AS sd, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75,
       max(number) AS max_value
FROM numbers
GROUP BY feature
