"""Spark session configuration, shared scratch storage and job utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RUNTIME_CONF = {
    # The JVM does not JIT-compile methods above 8,000 bytes, which whole-stage codegen over forty feature
    # columns exceeds. With this limit Spark splits such stages, which then run several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Limit Python worker memory use when rows contain long strings or images.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    # Spark only detects CSV rows with the wrong field count when it parses every column.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # JSON objects may contain duplicate keys. The last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size the codegen cache to fit every active recipe so that streams avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 10
_MAX_TASKS_PER_SPLIT = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("wardloom").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_conf(builder.getOrCreate())


def apply_runtime_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime config needed for the library's readers and wide rows, without overriding existing values."""
    for name, value in _RUNTIME_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="wardloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID to allow per-application cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/wardloom/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` in memory or on disk for the duration of the context. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to increase parallelism when its rows are expensive to process.

    A filter may leave most of its few partitions empty. A scan with more partitions than cores is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(n_cores, n_partitions * _MAX_TASKS_PER_SPLIT))
        if 0 < n_partitions <= n_cores
        else df
    )


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Apply `repartition_small_scan` if a partition has over twice the average rows per core. Triggers a count job."""
    max_rows, total_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return (
        repartition_small_scan(df)
        if total_rows
        and max_rows * df.sparkSession.sparkContext.defaultParallelism > 2 * total_rows
        else df
    )


def repartition_evenly(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition evenly into at least one partition per core, for when data size is a poor proxy for processing cost."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, n_tasks))


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` for each item in a thread pool, so other jobs can use the cluster while one is idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string such as `uid string, label int` into a `StructType`."""
    return StructType.fromDDL(ddl)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Missing keys become null and extra keys are ignored."""
    struct = parse_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_local_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
