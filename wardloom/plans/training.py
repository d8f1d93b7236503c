"""Train, evaluate and register a use case's candidate models."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardloom import schemas
from wardloom.models.base import build_training_set
from wardloom.models.candidates import train
from wardloom.models.linear import LinearClassifier
from wardloom.models.stored import Model
from wardloom.operators.metrics import compute_classification_summary
from wardloom.operators.registry import filter_by_use_case
from wardloom.operators.sampling import TEST, TRAIN
from wardloom.plans.datasets import (
    EXPERIMENT_VERSION,
    Dataset,
    read_dataset,
    get_version_folder,
    write_dataset,
)
from wardloom.session import checkpoint, run_concurrently, create_local_df
from wardloom.sources import files
from wardloom.sources.workspace import Workspace
from wardloom.use_cases import TabularUseCase

log = logging.getLogger(__name__)

# Precision, recall and F1 refer to class 1 for binary use cases and are macro-averaged for multiclass ones.
LEADERBOARD_SCHEMA = """
    model_name string, data_version bigint, n_rows bigint, n_test bigint, n_correct bigint,
    tp bigint, fp bigint, fn bigint, tn bigint,
    accuracy double, precision_score double, recall_score double, f1 double,
    train_time double, test_time double, uri string"""

_RESULT_FILE = "result.json"

Result = dict[str, Any]


def train_candidates(
    workspace: Workspace,
    dataset: Dataset,
    names: Sequence[str],
    on_result: Callable[[Result], None] | None = None,
) -> list[Result]:
    """Train the candidate models concurrently on a shared checkpointed split, then evaluate and save each one."""
    spark = workspace.spark
    use_case = dataset.use_case
    recipe = dataset.model_recipe
    folder = get_version_folder(workspace, "models", use_case, dataset.version)
    training_set = build_training_set(dataset.examples(TRAIN), len(recipe.inputs))
    test_df = checkpoint(dataset.examples(TEST))

    def train_candidate(name: str) -> Result:
        train_start = time.perf_counter()
        classifier = train(name, training_set)
        train_end = time.perf_counter()
        result = _scores(classifier.predict(test_df), use_case)
        result.update(
            train_time=train_end - train_start,
            test_time=time.perf_counter() - train_end,
        )
        result.update(
            use_case=use_case.name,
            model_name=name,
            data_version=dataset.version,
            n_rows=dataset.n_rows,
        )
        result["uri"] = Model(recipe, classifier).save(spark, f"{folder}/{name}")
        if isinstance(classifier, LinearClassifier) and recipe == dataset.recipe:
            result["coefficients"] = classifier.coefficients
        files.write_json(spark, f"{result['uri']}/{_RESULT_FILE}", result)
        log.info(
            "%(model_name)s: accuracy %(accuracy).4f, train %(train_time).1f s, test %(test_time).1f s",
            result,
        )
        if on_result:
            on_result(result)
        return result

    return run_concurrently(spark, train_candidate, names)


def train_and_register(
    workspace: Workspace,
    use_case: TabularUseCase,
    names: Sequence[str] | None = None,
    version: int | None = None,
) -> DataFrame:
    """Train on a stored dataset (the latest version by default) and return the leaderboard.

    Each candidate is registered as soon as it is saved, so rerunning after an interruption trains only the rest.
    """
    dataset = read_dataset(workspace, use_case, version)
    names = list(names or use_case.candidates)
    registered_df = filter_by_use_case(workspace.registry.read(), use_case).where(
        (col("data_version") == dataset.version)
        & col("model_name").isin(names)
        & is_saved_in_workspace(workspace)
    )
    results = [
        files.read_json(workspace.spark, f"{row.uri}/{_RESULT_FILE}")
        for row in registered_df.select("uri").collect()
    ]
    if pending_names := [
        name
        for name in names
        if name not in {result["model_name"] for result in results}
    ]:
        results += train_candidates(
            workspace,
            dataset,
            pending_names,
            lambda result: register_model(workspace, result),
        )
    return create_local_df(workspace.spark, results, LEADERBOARD_SCHEMA)


def run_experiment(
    workspace: Workspace, use_case: TabularUseCase, names: Sequence[str] | None = None
) -> DataFrame:
    """Build an experiment dataset and train on it without changing the versions table, registry or active model."""
    dataset, _ = write_dataset(workspace, use_case, EXPERIMENT_VERSION)
    return create_local_df(
        workspace.spark,
        train_candidates(workspace, dataset, names or use_case.candidates),
        LEADERBOARD_SCHEMA,
    )


def register_model(workspace: Workspace, entry: Mapping[str, Any]) -> None:
    """Insert an inactive registry entry, unless its model name and version are already registered."""
    entry_df = create_local_df(
        workspace.spark, [{**entry, "in_use": False}], schemas.MODEL_REGISTRY
    )
    workspace.registry.insert_new(entry_df.drop("created_at"))


def is_saved_in_workspace(workspace: Workspace) -> Column:
    """Return a predicate for registry entries whose model was saved in this workspace, not imported as metadata only."""
    return coalesce(col("uri").startswith(workspace.path("models", "")), lit(False))


def _scores(predictions: DataFrame, use_case: TabularUseCase) -> Result:
    summary = compute_classification_summary(predictions).first().asDict()
    if use_case.n_classes > 2:
        summary.update(
            precision_score=summary["macro_precision"],
            recall_score=summary["macro_recall"],
            f1=summary["macro_f1"],
        )
    return {**summary, "n_test": summary["n"]}
