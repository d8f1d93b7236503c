columns AS (
    SELECT feature, if(feature IN ('proto', 'service', 'state'), 'categorical', 'numeric') AS kind, position
    FROM unnest([
        'dur', 'proto', 'service', 'state', 'spkts', 'dpkts', 'sbytes', 'dbytes', 'rate', 'sttl', 'dttl', 'sload',
        'sloss', 'dloss', 'sjit', 'swin', 'tcprtt', 'smean', 'dmean', 'trans_depth', 'ct_srv_src', 'ct_dst_ltm',
        'ct_dst_ports', 'ct_state_ttl', 'is_same_endpoint'
    ]) WITH ORDINALITY listed(feature, position)
),
