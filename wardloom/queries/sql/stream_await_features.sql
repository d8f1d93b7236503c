-- The try at which each prepared message finds its record.
WITH
-- include opened_messages
attempts AS (
    SELECT message_id, use_case, uid, try_no::INT AS try_no,
           EXISTS (FROM feature_store s WHERE s.use_case = p.use_case AND s.uid = p.uid)
           OR EXISTS (
               FROM readable r
               WHERE r.topic = 'raw' AND r.use_case = p.use_case AND r.uid = p.uid
                 AND r.sent_at <= p.sent_at + to_seconds(5 * (try_no - 1))
           ) AS succeeds
    FROM readable p, range(1, 6) tries(try_no)
    WHERE topic = 'prepared'
)
SELECT message_id, use_case, uid, if(bool_or(succeeds), 'stored', 'dropped') AS status,
       coalesce(min(try_no) FILTER (succeeds), 5) AS tries
FROM attempts
GROUP BY message_id, use_case, uid
