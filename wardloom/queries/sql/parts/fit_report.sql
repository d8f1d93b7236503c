SELECT findings.* EXCLUDE (position),
       CASE WHEN drop_reason IS NULL THEN row_number() OVER (PARTITION BY drop_reason ORDER BY position)::INT END
           AS input_position,
       n_rows, data_version
FROM findings, written, next_version
