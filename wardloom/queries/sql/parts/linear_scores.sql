-- Needs `prepared` with `inputs` and `coefficients`.
ranked_classes AS (
    SELECT *, CASE WHEN list_count(inputs) = len(inputs) THEN list_sort(list_transform(coefficients, lambda c: {
        loss: -(c.intercept + list_sum(list_transform(c.weights, lambda w, i: w * inputs[i]))),
        class_id: c.class_id
    })) END AS ranking
    FROM prepared
),
scored AS (
    SELECT *, ranking[1].class_id AS prediction, ranking[2].loss - ranking[1].loss AS margin FROM ranked_classes
),
