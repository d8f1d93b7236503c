"""Linear classifiers fitted with MLlib, with coefficients stored as plain Python values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LinearSVC, LogisticRegression

from wardloom.functions.numeric import double_sql, is_finite_number
from wardloom.models.base import TARGET, VECTOR, FormulaClassifier, TrainingSet
from wardloom.session import run_concurrently

MAX_ITERATIONS = 1000
HINGE_PENALTY = 1e-4
HINGE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearClassifier(FormulaClassifier):
    """A linear model with a `class_id`, `intercept` and list of `weights` per class, in the registry's format."""

    coefficients: list[dict[str, Any]]

    @classmethod
    def of(
        cls, classes: Sequence[int], intercepts: Sequence[float], weights: Sequence[Any]
    ) -> "LinearClassifier":
        """Build a classifier from one intercept and one weight vector per class."""
        return cls(
            [
                {
                    "class_id": class_id,
                    "intercept": float(intercept),
                    "weights": [float(weight) for weight in vector],
                }
                for class_id, intercept, vector in zip(
                    classes, intercepts, weights, strict=True
                )
            ]
        )

    def can_score(self, n_inputs: int) -> bool:
        """Return whether there are at least two classes, each with `n_inputs` weights and no null or non-finite values."""

        def is_valid_entry(entry: Mapping[str, Any] | None) -> bool:
            if entry is None or entry["class_id"] is None or entry["weights"] is None:
                return False
            values = [entry["intercept"], *entry["weights"]]
            return len(entry["weights"]) == n_inputs and all(
                map(is_finite_number, values)
            )

        return len(self.coefficients) >= 2 and all(
            map(is_valid_entry, self.coefficients)
        )

    def restricted_to(self, classes: Sequence[int]) -> "LinearClassifier | None":
        """Return a classifier restricted to `classes`, or None if any of them is missing from the model."""
        selected = [
            entry for entry in self.coefficients if entry["class_id"] in classes
        ]
        return (
            LinearClassifier(selected)
            if {entry["class_id"] for entry in selected} == set(classes)
            else None
        )

    def class_scores(self) -> dict[int, str]:
        def build_score_sql(entry: Mapping[str, Any]) -> str:
            terms = (
                f"{double_sql(weight)} * inputs[{index}]"
                for index, weight in enumerate(entry["weights"])
            )
            return " + ".join((double_sql(entry["intercept"]), *terms))

        return {
            entry["class_id"]: build_score_sql(entry) for entry in self.coefficients
        }


def train_logistic(data: TrainingSet, c: float = 1.0) -> LinearClassifier:
    """Fit logistic regression with an intercept and L2 regularisation of inverse strength `c`."""
    estimator = LogisticRegression(
        featuresCol=VECTOR,
        labelCol=TARGET,
        maxIter=MAX_ITERATIONS,
        regParam=1 / (c * data.n_rows),
        standardization=False,
    )
    model = estimator.fit(data.for_mllib())
    if len(data.classes) == 2:
        weights = [[0.0] * data.n_inputs, model.coefficients.toArray()]
        return LinearClassifier.of(data.classes, [0.0, model.intercept], weights)
    return LinearClassifier.of(
        data.classes, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )


def train_linear_hinge(
    data: TrainingSet, penalty: float = HINGE_PENALTY
) -> LinearClassifier:
    """Fit a one-vs-rest linear SVM with hinge loss and L2 regularisation."""

    def fit_one_vs_rest(class_id: int) -> tuple[float, Sequence[float]]:
        if len(data.classes) == 2 and class_id == data.classes[0]:
            return (
                0.0,
                [0.0] * data.n_inputs,
            )  # Binary classification needs only one decision boundary.
        estimator = LinearSVC(
            featuresCol=VECTOR,
            labelCol=TARGET,
            maxIter=MAX_ITERATIONS,
            regParam=penalty,
            tol=HINGE_TOLERANCE,
            standardization=False,
        )
        model = estimator.fit(data.for_mllib(positive=class_id))
        return model.intercept, model.coefficients.toArray()

    intercepts, weights = zip(
        *run_concurrently(data.rows.sparkSession, fit_one_vs_rest, data.classes),
        strict=True,
    )
    return LinearClassifier.of(data.classes, intercepts, weights)
