"""Read-only access to exported tables, each stored at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wardloom import schemas
from wardloom.session import apply_runtime_conf
from wardloom.sources.workspace import BATCH_BYTES, Workspace

_SCHEMAS = {
    "connections": schemas.to_ddl({"line_id": "bigint", **schemas.CONNECTION_RECORD}),
    "executables": schemas.to_ddl({"line_id": "bigint", **schemas.EXECUTABLE_RECORD}),
    "url_scans": schemas.to_ddl({"line_id": "bigint", **schemas.URL_SCAN_RECORD}),
    "flow_archives": schemas.ARCHIVES,
    "image_archives": schemas.ARCHIVES,
    "images": schemas.IMAGES,
    "messages": schemas.MESSAGES,
    "verdicts": schemas.VERDICTS,
    "feature_store": schemas.FEATURE_STORE,
    "predictions": schemas.PREDICTIONS,
    "dataset_versions": schemas.DATASET_VERSIONS,
    "model_registry": schemas.MODEL_REGISTRY,
}


class ExportReader:
    """Reads the exported tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_runtime_conf(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a folder of files."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, in_any_order: bool = False) -> DataFrame:
        """Read a table as a streaming DataFrame.

        Export files are unordered, so they all arrive in one micro-batch, which the job splits into bounded
        ID ranges. Jobs that do not depend on row order can set `in_any_order` to read a few files per trigger.
        """
        rate_limit_options = {"maxBytesPerTrigger": BATCH_BYTES} if in_any_order else {}
        reader = self.spark.readStream.schema(_SCHEMAS[name]).options(
            **rate_limit_options
        )
        # The file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def working_copy(self, *names: str) -> Workspace:
        """Create a scratch workspace whose tables start as shallow clones of the named exports."""
        workspace = Workspace.scratch(self.spark)
        tables = {
            "feature_store": workspace.features,
            "predictions": workspace.predictions,
            "dataset_versions": workspace.versions,
            "model_registry": workspace.registry,
        }
        for name in names:
            tables[name].create(base=self.path(name))
        return workspace
