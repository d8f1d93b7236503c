source AS (
    SELECT * EXCLUDE (url, status), if(status = 'phishing', 1, 0) AS label
    FROM url_scans
    WHERE status IN ('legitimate', 'phishing')
),
-- include raw_cells
