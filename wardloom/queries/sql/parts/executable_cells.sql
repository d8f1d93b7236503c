source AS (SELECT * EXCLUDE (file_name, md5, legitimate), legitimate AS label FROM executables),
-- include raw_cells
-- include feature_pairs
