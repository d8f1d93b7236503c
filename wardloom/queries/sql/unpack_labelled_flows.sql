-- The labelled network flows with one typed column per feature.
WITH chosen AS (SELECT 'multiclass' AS use_case),
-- include flow_columns
-- include stored_cells
by_name AS (
    SELECT line_id AS uid, label AS outcome, map(list(feature), list(number)) AS n, map(list(feature), list(text)) AS t
    FROM cells
    WHERE line_id IS NOT NULL
    GROUP BY line_id, label
)
SELECT uid, outcome, n.dur, t.proto, t.service, t.state, n.spkts, n.dpkts, n.sbytes, n.dbytes, n.rate, n.sttl, n.dttl,
       n.sload, n.sloss, n.dloss, n.sjit, n.swin, n.tcprtt, n.smean, n.dmean, n.trans_depth, n.ct_srv_src,
       n.ct_dst_ltm, n.ct_dst_ports, n.ct_state_ttl, n.is_same_endpoint
FROM by_name
