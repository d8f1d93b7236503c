-- The ordinal codes of the connections' text features.
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code, category,
       count(*) AS n_rows
FROM connections UNPIVOT INCLUDE NULLS (category FOR feature IN (protocol_type, service, flag))
GROUP BY feature, category
