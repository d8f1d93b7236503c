"""Synthetic documents for testing the corpus operators."""

import os
import random
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "row",
        "given",
        "line",
        "lines",
        "place",
        "site",
        "words",
        "all",
        "count",
        "node",
        "label",
    ),
    *(
        "score",
        "kept",
        "spans",
        "sanitised",
        "licenses",
        "n_removed_lines",
        "length",
        "vector",
        "shard",
        "_salt",
    ),
)

# Null, empty and whitespace-only texts, null and duplicate ids, and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None, "odd"),
    (902, "", None),
    (903, " \t\r\n\x0b\x0c ", "odd"),
    (None, "a text without an id", "odd"),
    (904, "one of two texts 😀 under one id", "odd"),
    (904, "the other\u00a0one\x00", "odd"),
    (905, "a row that comes twice", "odd"),
    (905, "a row that comes twice", "odd"),
    (None, None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows`, with extra columns whose names collide with the operators' columns."""
    return make_df(spark, schema, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def prose(seed: int, n_words: int) -> str:
    """Generate text of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
