"""Gaussian naive Bayes, fitted in a single aggregation and scored in log space."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import avg, posexplode, var_pop

from wardloom.functions.numeric import double_sql
from wardloom.models.base import FormulaClassifier, TrainingSet

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class GaussianClassifier(FormulaClassifier):
    """Gaussian naive Bayes model holding class priors and per-class feature means and variances."""

    classes: list[int]
    priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]

    def class_scores(self) -> dict[int, str]:
        def joint_log_likelihood_sql(
            prior: float, means: list[float], variances: list[float]
        ) -> str:
            constant = (
                math.log(prior)
                - sum(math.log(2 * math.pi * variance) for variance in variances) / 2
            )
            terms = (
                f"pow(inputs[{index}] - {double_sql(mean)}, 2) / {double_sql(2 * variance)}"
                for index, (mean, variance) in enumerate(
                    zip(means, variances, strict=True)
                )
            )
            return " - ".join((double_sql(constant), *terms))

        return dict(
            zip(
                self.classes,
                map(joint_log_likelihood_sql, self.priors, self.means, self.variances),
                strict=True,
            )
        )


def train_naive_bayes(data: TrainingSet) -> GaussianClassifier:
    """Estimate priors, means and population variances."""
    moments = (
        data.rows.select("label", posexplode("inputs").alias("position", "value"))
        .groupBy("label", "position")
        .agg(avg("value"), var_pop("value"))
        .collect()
    )
    means, variances = np.array(sorted(moments))[:, 2:].T.reshape(
        2, len(data.classes), data.n_inputs
    )
    priors = np.array(
        [data.class_sizes[class_id] / data.n_rows for class_id in data.classes]
    )
    overall_variances = priors @ (variances + (means - priors @ means) ** 2)
    smoothed_variances = variances + VARIANCE_SMOOTHING * (
        overall_variances.max() or 1.0
    )
    return GaussianClassifier(
        data.classes, priors.tolist(), means.tolist(), smoothed_variances.tolist()
    )
