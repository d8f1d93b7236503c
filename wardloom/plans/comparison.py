"""Compare stored linear models against the current labels, each using its own preprocessing recipe.

Scoring dozens of models in SQL would generate thousands of expressions. Instead, Spark parses each
payload once and computes each distinct transform and encoding once. Tasks then run the per-model
scaling and matrix multiplication in NumPy and return only counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from wardloom.functions.numeric import ratio
from wardloom.functions.payloads import unpack_payload
from wardloom.functions.vectors import to_matrix
from wardloom.operators.profiling import NUMERIC
from wardloom.operators.recipes import FeatureTransform, Recipe
from wardloom.operators.review import filter_labelled
from wardloom.plans.scoring import RegisteredModel
from wardloom.schemas import MODEL_KEY
from wardloom.session import create_local_df, repartition_small_scan, union_all

_COUNT_COLUMNS = ("n_scored", "n_skipped", "n_correct")
_COUNTS_SCHEMA = """
    use_case string, model_name string, data_version bigint, n_scored bigint, n_skipped bigint, n_correct bigint"""


class _Scorer(NamedTuple):
    """A linear model whose inputs are indices into the shared, unscaled feature matrix."""

    key: dict[str, str | int]
    columns: list[int]
    means: np.ndarray
    sds: np.ndarray
    coefficients: list[dict]


def compare_models(
    feature_store: DataFrame, models: Sequence[RegisteredModel]
) -> DataFrame:
    """Rank models per use case by accuracy on labelled records. Each model skips records missing any of its inputs."""
    partial_counts = [
        create_local_df(
            feature_store.sparkSession, map(_key, models), _COUNTS_SCHEMA
        ).fillna(0)
    ]
    for use_case in sorted({entry.use_case for entry in models}):
        labelled_df = (
            filter_labelled(feature_store)
            .where(col("use_case") == use_case)
            .select("outcome", "features")
        )
        partial_counts.append(
            _compute_score_counts(
                repartition_small_scan(labelled_df),
                [entry for entry in models if entry.use_case == use_case],
            )
        )
    counts = (
        union_all(partial_counts)
        .groupBy(*MODEL_KEY)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    rank_window = Window.partitionBy("use_case").orderBy(
        desc("accuracy"), desc("data_version"), "model_name"
    )
    accuracy_df = counts.withColumn(
        "accuracy", ratio(col("n_correct"), col("n_scored"))
    )
    return accuracy_df.withColumn("model_rank", row_number().over(rank_window))


def _key(entry: RegisteredModel) -> dict[str, str | int]:
    return dict(zip(MODEL_KEY, entry.key, strict=True))


def _compute_score_counts(
    labelled_df: DataFrame, models: Sequence[RegisteredModel]
) -> DataFrame:
    shared_transforms: list[FeatureTransform] = []

    def get_or_add_column_index(transform: FeatureTransform) -> int:
        unscaled_transform = replace(transform, mean=0.0, sd=1.0)
        if unscaled_transform not in shared_transforms:
            shared_transforms.append(unscaled_transform)
        return shared_transforms.index(unscaled_transform)

    def build_scorer(entry: RegisteredModel) -> _Scorer:
        transforms = entry.model.recipe.inputs
        scaling_params = [
            (transform.mean, transform.sd) if transform.kind == NUMERIC else (0, 1)
            for transform in transforms
        ]
        means, sds = np.array(scaling_params, float).reshape(-1, 2).T
        coefficients = sorted(
            entry.model.classifier.coefficients, key=lambda coef: coef["class_id"]
        )
        return _Scorer(
            _key(entry),
            [get_or_add_column_index(transform) for transform in transforms],
            means,
            sds,
            coefficients,
        )

    scorers = [build_scorer(entry) for entry in models]
    recipe = Recipe(tuple(shared_transforms))
    unscaled_df = recipe.apply(
        unpack_payload(labelled_df, recipe.source_columns)
    ).select("outcome", "inputs")
    return unscaled_df.mapInArrow(partial(_evaluate_batches, scorers), _COUNTS_SCHEMA)


def _evaluate_batches(
    scorers: Sequence[_Scorer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            feature_matrix, labels = (
                to_matrix(batch["inputs"]),
                batch["outcome"].to_numpy(),
            )
            yield pa.RecordBatch.from_pylist(
                [_evaluate_scorer(scorer, feature_matrix, labels) for scorer in scorers]
            )


def _evaluate_scorer(
    scorer: _Scorer, feature_matrix: np.ndarray, labels: np.ndarray
) -> dict[str, str | int]:
    with np.errstate(all="ignore"):
        inputs = (feature_matrix[:, scorer.columns] - scorer.means) / scorer.sds
    valid_mask = np.isfinite(inputs).all(axis=1)
    inputs = inputs[valid_mask]
    scores = np.array(
        [
            coef["intercept"] + inputs @ np.array(coef["weights"])
            for coef in scorer.coefficients
        ]
    )
    predictions = np.array([coef["class_id"] for coef in scorer.coefficients])[
        scores.argmax(axis=0)
    ]
    counts = (
        len(inputs),
        len(labels) - len(inputs),
        int((predictions == labels[valid_mask]).sum()),
    )
    return scorer.key | dict(zip(_COUNT_COLUMNS, counts, strict=True))
