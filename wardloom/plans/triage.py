"""Suggest labels for unlabelled records directly from labelled ones, without registering a model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size

from wardloom.functions.numeric import has_no_nulls
from wardloom.functions.payloads import unpack_payload
from wardloom.models.naive_bayes import train_naive_bayes
from wardloom.models.neighbours import NEIGHBOURS
from wardloom.models.stored import Model
from wardloom.models.validation import Study
from wardloom.operators.fitting import filter_complete_records
from wardloom.operators.neighbours import NeighbourIndex, majority_label
from wardloom.operators.registry import filter_by_use_case
from wardloom.plans.datasets import get_stored_records
from wardloom.plans.feedback import put_up_for_review
from wardloom.plans.scoring import active_models
from wardloom.session import (
    cached,
    create_empty_df,
    materialize,
    repartition_small_scan,
)
from wardloom.sources.workspace import Workspace
from wardloom.use_cases import TabularUseCase, get_confirmed_label

_SUGGESTIONS_SCHEMA = "uid string, log_odds double, prediction int"
_VOTES_SCHEMA = "uid string, neighbours array<struct<distance double, uid string, label int>>, prediction int"


def suggest_by_naive_bayes(workspace: Workspace, use_case: TabularUseCase) -> DataFrame:
    """Write and return a review queue of a binary use case's complete unlabelled records, with log odds.

    Suggestions are stored as the records' predictions so reviewers can submit verdicts on them. The queue
    is empty unless both classes are present and at least one feature is correlated with the label.
    """
    records = filter_complete_records(
        get_stored_records(workspace.features.read(), use_case), use_case.features
    )
    rules = replace(use_case.rules, undefined_r_is_weak=True)
    with cached(records):
        recipe, training_set = Study(records, use_case.features, rules).learn_from(
            expr("label IN (0, 1)")
        )
        suggestions = create_empty_df(workspace.spark, _SUGGESTIONS_SCHEMA)
        if len(training_set.classes) == 2 and training_set.n_inputs:
            predictions = Model(recipe, train_naive_bayes(training_set)).score(
                records.where("label IS NULL")
            )
            suggestions = predictions.withColumnRenamed("decision", "log_odds")
        suggestions = materialize(suggestions.select("uid", "log_odds", "prediction"))
    put_up_for_review(
        workspace, use_case, suggestions.withColumn("model_name", lit("gnb"))
    )
    return workspace.table(
        f"{use_case.name}_review_suggestions", _SUGGESTIONS_SCHEMA
    ).replace(suggestions)


def suggest_by_neighbours(
    workspace: Workspace,
    use_case: TabularUseCase,
    k: int = NEIGHBOURS,
    exact: bool = True,
) -> DataFrame:
    """Return each unlabelled record's k nearest labelled `neighbours` and their majority vote as `prediction`.

    Distances use inputs preprocessed by the active model's recipe; records with null inputs are excluded.
    The result is empty if there is no active model or there are fewer than k labelled records.
    """
    active_model = active_models(workspace).get(use_case.name)
    if active_model is None:
        return create_empty_df(workspace.spark, _VOTES_SCHEMA)
    recipe = active_model.model.recipe
    records = repartition_small_scan(
        filter_by_use_case(workspace.features.read(), use_case)
    )
    prepared_df = recipe.apply(unpack_payload(records, recipe.source_columns))
    points = materialize(
        prepared_df.select("uid", get_confirmed_label().alias("label"), "inputs")
    ).where(has_no_nulls())
    index = NeighbourIndex.build(points.where("label IS NOT NULL"), k)
    neighbours = (index if exact else index.calibrated()).search(
        points.where("label IS NULL"), exact
    )
    return neighbours.where(size("neighbours") == k).withColumn(
        "prediction", majority_label()
    )
