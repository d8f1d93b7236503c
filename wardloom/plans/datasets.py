"""Build versioned, reproducible datasets from the labelled records in the feature store."""

import json
import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardloom import schemas
from wardloom.functions.numeric import has_no_nulls
from wardloom.functions.payloads import unpack_payload, deduplicate_keys
from wardloom.operators.fitting import RecipeFit, fit_recipe
from wardloom.operators.profiling import discover_features
from wardloom.operators.recipes import Recipe
from wardloom.operators.registry import get_next_version, filter_by_use_case
from wardloom.operators.review import filter_labelled
from wardloom.operators.sampling import filter_by_split, train_test_split
from wardloom.session import (
    cached,
    run_concurrently,
    create_local_df,
    repartition_small_scan,
)
from wardloom.sources import files
from wardloom.sources.delimited import CSV_DIALECT
from wardloom.sources.workspace import Workspace
from wardloom.use_cases import TabularUseCase, UseCase, get_confirmed_label

log = logging.getLogger(__name__)

# Version number reserved for experiments; never recorded in the versions table.
EXPERIMENT_VERSION = 0

# Payload keys that identify a record or leak its label.
NON_FEATURE_COLUMNS = (
    "uid",
    "file_name",
    "md5",
    "url",
    "label",
    "outcome",
    "legitimate",
    "status",
)

_MANIFEST = "dataset.json"


@dataclass(frozen=True)
class Dataset:
    """Preprocessed rows with `uid`, `label`, `split` and one column per input of a recipe fitted on `n_fitted` records."""

    use_case: TabularUseCase
    version: int
    recipe: Recipe
    n_fitted: int
    n_rows: int
    rows: DataFrame

    @property
    def model_recipe(self) -> Recipe:
        """The recipe without constant inputs, which no model can learn from."""
        return self.recipe.without_flat_inputs()

    def examples(self, split: str) -> DataFrame:
        """Return `uid`, `label` and `inputs` for the split's rows with a valid class label and no null inputs."""
        inputs = self.model_recipe.assembled_inputs().alias("inputs")
        split_df = filter_by_split(self.rows, split).where(
            col("label").between(0, self.use_case.n_classes - 1)
        )
        return split_df.select("uid", "label", inputs).where(has_no_nulls())


def get_stored_records(feature_store: DataFrame, use_case: TabularUseCase) -> DataFrame:
    """Return the use case's records with `uid`, `label`, `has_payload` and one column per feature."""
    records = repartition_small_scan(
        filter_by_use_case(feature_store, use_case).select(
            "uid", get_confirmed_label().alias("label"), "features"
        )
    )
    return unpack_payload(records, use_case.features).drop("features")


def get_labelled_records(
    feature_store: DataFrame, use_case: TabularUseCase
) -> DataFrame:
    """Return the records usable for training: those with both a label and a payload."""
    return (
        get_stored_records(filter_labelled(feature_store), use_case)
        .where("has_payload")
        .drop("has_payload")
    )


def publish_dataset(
    workspace: Workspace,
    use_case: TabularUseCase,
    feature_store: DataFrame | None = None,
) -> tuple[Dataset, RecipeFit]:
    """Write the next dataset version, recording it only after the write completes.

    `feature_store` is any DataFrame with `uid`, `features` and `outcome`, such as one read from a database. It defaults
    to the workspace's feature store. If it has no `use_case` column, all rows are assigned to this use case.
    """
    version = get_next_version(workspace.versions.read(), use_case)
    dataset, fit = write_dataset(workspace, use_case, version, feature_store)
    input_types = dict.fromkeys(dataset.recipe.input_names, "double")
    record_version(
        workspace,
        use_case,
        version,
        len(input_types),
        {**input_types, "label": "int"},
        dataset.recipe,
    )
    return dataset, fit


def publish_discovered(
    workspace: Workspace,
    use_case: TabularUseCase,
    feature_store: DataFrame,
    excluded_keys: Collection[str] = NON_FEATURE_COLUMNS,
) -> tuple[Dataset, RecipeFit] | None:
    """Publish a dataset using all labelled payload keys except `excluded_keys` as features; return None if none remain."""
    labelled_df = filter_labelled(_get_use_case_rows(feature_store, use_case))
    if not (
        features := discover_features(
            repartition_small_scan(labelled_df), "features", excluded_keys
        )
    ):
        return None
    deduplicated_df = labelled_df.withColumn("features", deduplicate_keys("features"))
    return publish_dataset(
        workspace, replace(use_case, features=features), deduplicated_df
    )


def write_dataset(
    workspace: Workspace,
    use_case: TabularUseCase,
    version: int,
    feature_store: DataFrame | None = None,
) -> tuple[Dataset, RecipeFit]:
    """Fit the recipe, preprocess and split the labelled records, and write them as Parquet and CSV.

    Each attempt writes to its own folder and commits by writing a manifest. Readers use the latest committed attempt.
    """
    spark = workspace.spark
    version_folder = get_version_folder(workspace, "datasets", use_case, version)
    attempt_folder = f"{version_folder}/{len(files.list_folders_with_marker(spark, version_folder, _MANIFEST)) + 1:06d}-{uuid.uuid4().hex[:12]}"
    feature_store = (
        workspace.features.read()
        if feature_store is None
        else _get_use_case_rows(feature_store, use_case)
    )
    with cached(get_labelled_records(feature_store, use_case)) as records:
        fit = fit_recipe(
            records,
            use_case.features,
            use_case.rules,
            code_folder=f"{attempt_folder}/codes",
        )
        prepared_df = train_test_split(fit.prepare(records), "uid").select(
            "uid", *fit.recipe.named_inputs(), "label", "split"
        )
        writers = {
            "rows": prepared_df.write.format("parquet").partitionBy("split"),
            "csv": prepared_df.write.format("csv").options(header=True, **CSV_DIALECT),
        }
        run_concurrently(
            spark, lambda name: writers[name].save(f"{attempt_folder}/{name}"), writers
        )
    written_df = _read_rows(workspace, attempt_folder, fit.recipe)
    n_rows = written_df.count() if use_case.rules.drop_incomplete_rows else fit.n_rows
    manifest = {
        "n_fitted": fit.n_rows,
        "n_rows": n_rows,
        "recipe": fit.recipe.to_dicts(),
    }
    files.write_json(spark, f"{attempt_folder}/{_MANIFEST}", manifest)
    log.info(
        "Wrote %s dataset version %d with %d rows; dropped %s",
        use_case.name,
        version,
        n_rows,
        fit.dropped,
    )
    return Dataset(use_case, version, fit.recipe, fit.n_rows, n_rows, written_df), fit


def read_dataset(
    workspace: Workspace, use_case: TabularUseCase, version: int | None = None
) -> Dataset:
    """Read a stored dataset, defaulting to the latest recorded version."""
    if version is None:
        version = max(get_next_version(workspace.versions.read(), use_case) - 1, 1)
    version_folder = get_version_folder(workspace, "datasets", use_case, version)
    committed_attempts = files.list_folders_with_marker(
        workspace.spark, version_folder, _MANIFEST
    )
    if not committed_attempts:
        raise FileNotFoundError(f"No finished dataset in {version_folder}")
    attempt_folder = f"{version_folder}/{committed_attempts[-1]}"
    manifest = files.read_json(workspace.spark, f"{attempt_folder}/{_MANIFEST}")
    recipe = Recipe.from_dicts(manifest["recipe"])
    prepared_df = _read_rows(workspace, attempt_folder, recipe)
    return Dataset(
        use_case, version, recipe, manifest["n_fitted"], manifest["n_rows"], prepared_df
    )


def record_version(
    workspace: Workspace,
    use_case: UseCase,
    version: int,
    n_features: int,
    column_types: Mapping[str, str],
    recipe: Recipe | None = None,
) -> None:
    """Insert a dataset version row with the current timestamp, unless the version already exists."""
    row = {
        "use_case": use_case.name,
        "data_version": version,
        "n_features": n_features,
        "column_types": json.dumps(dict(column_types)),
        "factors": recipe and recipe.to_dicts(),
    }
    workspace.versions.insert_new(
        create_local_df(workspace.spark, [row], schemas.DATASET_VERSIONS).drop(
            "created_at"
        )
    )


def get_version_folder(
    workspace: Workspace, artifact_type: str, use_case: UseCase, version: int
) -> str:
    """Return the path of a version's `datasets` or `models` folder."""
    return workspace.path(
        artifact_type,
        use_case.name,
        "experiment" if version == EXPERIMENT_VERSION else f"version{version}",
    )


def _get_use_case_rows(feature_store: DataFrame, use_case: TabularUseCase) -> DataFrame:
    if "use_case" in feature_store.columns:
        return filter_by_use_case(feature_store, use_case)
    return feature_store.withColumn("use_case", lit(use_case.name))


def _read_rows(workspace: Workspace, folder: str, recipe: Recipe) -> DataFrame:
    column_types = {
        "uid": "string",
        **dict.fromkeys(recipe.input_names, "double"),
        "label": "int",
        "split": "string",
    }
    return workspace.spark.read.schema(schemas.to_ddl(column_types)).parquet(
        f"{folder}/rows"
    )
