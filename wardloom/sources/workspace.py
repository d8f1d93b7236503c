"""The root folder for the tables, datasets, models and streaming checkpoints of one deployment."""

from typing import Any

from pyspark.sql import SparkSession

from wardloom import schemas
from wardloom.session import new_scratch_path, apply_runtime_conf
from wardloom.sources.tables import Table

BATCH_BYTES = 16 * 2**30


class Workspace:
    """Pipeline state stored under one root path. Its tables may hold one or more use cases.

    Its streams process about `batch_bytes` of data per batch, regardless of backlog size.
    """

    def __init__(self, spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES):
        self.spark = apply_runtime_conf(spark)
        self.root = root.rstrip("/")
        self.batch_bytes = batch_bytes
        self.features = self.table(
            "features", schemas.FEATURE_STORE, key=schemas.RECORD_KEY
        )
        self.predictions = self.table(
            "predictions", schemas.PREDICTIONS, key=schemas.RECORD_KEY
        )
        self.versions = self.table(
            "versions", schemas.DATASET_VERSIONS, key=schemas.VERSION_KEY
        )
        self.registry = self.table(
            "registry", schemas.MODEL_REGISTRY, key=schemas.MODEL_KEY
        )
        self.dead_letters = self.table("dead_letters", schemas.DEAD_LETTERS)
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, key=["archive_id", "reason"]
        )
        self.alerts = self.table("alerts", schemas.ALERTS, key=["use_case", "alert"])

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join((self.root, *parts))

    def table(self, name: str, schema: str, **options: Any) -> Table:
        """Return a handle to the named table, whether or not it has been written to yet."""
        return Table(self.spark, self.path("tables", name), schema, **options)
