"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is the
directory containing `documents.parquet` and `labels.parquet`. All stages except the last preserve the input
schema, regardless of column names, and recompute `n_chars` when they modify the text.

Every stage treats null text as empty, accepts null and duplicate ids, never truncates text, and returns empty
output for empty input. Rows with the same id and text are processed identically and deduplicated in stage three.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from wardloom.llm.boilerplate import remove_boilerplate
from wardloom.llm.columns import WORD_PATTERN
from wardloom.llm.near_duplicates import drop_near_duplicates
from wardloom.llm.packing import assemble_sequences
from wardloom.llm.quality_classifier import quality_score
from wardloom.llm.queries import (
    MIN_QUALITY_SCORE,
    train_corpus_quality_model,
    pack_for_training,
    read_table,
)
from wardloom.llm.sanitising import sanitise
from wardloom.session import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. If there are no labels, keep all documents."""
    return docs.where(
        quality_score(train_corpus_quality_model(docs, sf_dir), "text")
        >= MIN_QUALITY_SCORE
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only boilerplate.

    Each shared line is kept in the first document containing it, preserving one copy of widely duplicated text.
    """
    cleaned = remove_boilerplate(_wrap_input_columns(docs, "source"), keep_first=True)
    return _unwrap_input_columns(
        cleaned.where((col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)),
        col("text"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that would disclose it. No documents are dropped."""
    return _unwrap_input_columns(sanitise(_wrap_input_columns(docs)), col("sanitised"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 1,024-token sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the padded training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


def _wrap_input_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Nest the input columns in a struct so an operator's output columns cannot overwrite them."""
    input_struct = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", *required_columns, input_struct.alias("given"))


def _unwrap_input_columns(wrapped_df: DataFrame, text: Column) -> DataFrame:
    docs = wrapped_df.select(
        col("given").withField("text", text).alias("given")
    ).select("given.*")
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
