-- Needs `records` with a JSON `body` and a `recipe`.
unchecked AS (
    SELECT *, list_transform(recipe, lambda f: CASE
        WHEN f.kind = 'categorical' THEN coalesce(
            CASE WHEN json_type(body, f.feature) = 'VARCHAR'
                 THEN list_position(f.categories, body ->> f.feature) - 1 END,
            len(f.categories), 0)
        WHEN json_type(body, f.feature) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
        WHEN f.boxcox_lambda IS NULL THEN (try_cast(body ->> f.feature AS DOUBLE) - f.mean) / f.sd
        WHEN try_cast(body ->> f.feature AS DOUBLE) >= 0 THEN
            ((pow(try_cast(body ->> f.feature AS DOUBLE), f.boxcox_lambda) - 1) / f.boxcox_lambda - f.mean) / f.sd
    END) AS results
    FROM records
),
prepared AS (
    SELECT *, list_transform(results, lambda x: CASE WHEN isfinite(x) THEN x END) AS inputs FROM unchecked
),
