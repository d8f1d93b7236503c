"""Train a document quality classifier on labelled texts and score a corpus without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from wardloom.llm.byte_network import ByteNetwork, fit_network
from wardloom.llm.columns import to_valid_utf8
from wardloom.session import materialize, union_all
from wardloom.sources import files


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows_per_class: int = 4000,
    max_bytes_per_class: int = 32 * 2**20,
    steps: int = 800,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ByteNetwork:
    """Train the byte network on documents labelled 1 (good) or 0 (poor) in `labels`, joined by ID.

    Training uses a sample of untruncated texts, selected by a seeded hash of the ID and capped by
    `max_rows_per_class` and `max_bytes_per_class`. The text is the only feature.

    Null text is treated as empty. Null IDs, other label values and IDs with conflicting labels are ignored.
    Duplicate IDs are deduplicated, keeping the lexicographically greatest text. If either class has no examples
    (e.g. with empty tables), the model predicts the smoothed fraction of good labels for every text.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    targets = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("double").alias("label")
    )
    valid = (
        targets.where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched = materialize(
        valid.join(texts, "id", "left_semi").withColumn(
            "draw", xxhash64("id", lit(seed))
        )
    )
    good_prior = matched.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]

    sampled_ids = union_all(
        matched.where(f"label = {label}").orderBy("draw").limit(max_rows_per_class)
        for label in (0, 1)
    )
    examples = (
        texts.join(broadcast(sampled_ids), "id")
        .groupBy("label", "draw")
        .agg(F.max("text").alias("text"))
    )
    text_bytes = to_valid_utf8("text").cast("binary").alias("data")
    n_bytes = octet_length("data")
    eligible = examples.select("label", "draw", text_bytes).where(
        n_bytes <= max_bytes_per_class
    )
    running_bytes = F.sum(n_bytes).over(Window.partitionBy("label").orderBy("draw"))
    sample = sorted(
        eligible.withColumn("total", running_bytes)
        .where(col("total") <= max_bytes_per_class)
        .collect()
    )
    poor_texts, good_texts = (
        [bytes(row.data) for row in sample if row.label == label] for label in (0, 1)
    )
    return fit_network(poor_texts, good_texts, good_prior, steps, seed)


def quality_score(model: ByteNetwork, text: Column | str) -> Column:
    """Return the probability that a text is good, using all of its bytes. Null text is scored as empty.

    Rows are scored independently, so duplicate rows, extra columns and empty tables need no special handling.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts.to_pylist()), pa.float64())

    return score(to_valid_utf8(text).cast("binary"))


def save_quality_model(spark: SparkSession, model: ByteNetwork, path: str) -> None:
    """Write the model weights to a new JSON file."""
    files.write_json(
        spark,
        path,
        {name: weights.tolist() for name, weights in model._asdict().items()},
    )


def load_quality_model(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a model written by `save_quality_model`."""
    return ByteNetwork(
        **{
            name: np.array(values, np.float32)
            for name, values in files.read_json(spark, path).items()
        }
    )
