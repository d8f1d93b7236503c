-- How often each payload key has each JSON type.
WITH
-- include payloads
entries AS (
    SELECT use_case, entry.key AS json_key, entry.type AS json_type FROM payloads, json_each(body) entry
),
counts AS (
    SELECT use_case, json_key, count(*) AS n,
           count(*) FILTER (json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_numbers,
           count(*) FILTER (json_type = 'VARCHAR') AS n_texts,
           count(*) FILTER (json_type = 'NULL') AS n_nulls,
           n - n_numbers - n_texts - n_nulls AS n_other
    FROM entries
    GROUP BY use_case, json_key
)
SELECT use_case, json_key, if(n_numbers > 0 AND n_texts + n_other = 0, 'numeric', 'categorical') AS kind,
       n_numbers, n_texts, n_nulls, n_other, n_payloads - n AS n_absent
FROM counts JOIN (SELECT use_case, count(body) AS n_payloads FROM payloads GROUP BY use_case) USING (use_case)
