-- Needs `records` with a JSON `body` and a `recipe`.
prepared AS (
    SELECT *, list_transform(recipe, lambda f:
        CASE WHEN json_type(body, f.feature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND isfinite(try_cast(body ->> f.feature AS DOUBLE)) THEN try_cast(body ->> f.feature AS DOUBLE) END
    ) AS inputs
    FROM records
),
