"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes `(spark, data_dir)` and reads full tables: `documents` (doc_id, text, source), `labels`
(doc_id, quality), `pages` (page_id, url, html) or `embeddings` (vec_id, embedding). Large outputs such as
token IDs are reported as digests to make runs easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wardloom.llm.boilerplate import MIN_SITES, remove_boilerplate
from wardloom.llm.byte_network import ByteNetwork
from wardloom.llm.licenses import scan_licenses
from wardloom.llm.main_text import main_text
from wardloom.llm.near_duplicates import group_near_duplicates
from wardloom.llm.packing import pack_documents
from wardloom.llm.personal_data import PII_KINDS
from wardloom.llm.quality_classifier import quality_score, train_quality_model
from wardloom.llm.quality_rules import apply_quality_rules
from wardloom.llm.sanitising import sanitise
from wardloom.llm.sentence_pieces import encode_and_decode
from wardloom.llm.vector_search import nearest_neighbours
from wardloom.session import apply_runtime_conf

MIN_QUALITY_SCORE = 0.5

TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= {MIN_SITES} AS removed FROM lines GROUP BY trimmed
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
       count(*) FILTER (removed) AS n_removed_lines
FROM lines JOIN spread USING (trimmed)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles
    FROM split
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id, len(shingles)
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum of its token IDs."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    round_trip = encode_and_decode(
        "text", _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    ).alias("coded")
    documents = read_table(spark, data_dir, "documents").select("doc_id", round_trip)
    return documents.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, with the spans of the PII and of the terms that disclose it."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("term"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score. The `held_out` third is excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    score = quality_score(train_corpus_quality_model(documents, data_dir), "text")
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and whether it passes the weighted rule vote."""
    scored, _ = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in at least `MIN_SITES` sources."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and its highest license notice containment score."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        coalesce(array_max("license_matches.containment"), lit(0.0)).alias(
            "containment"
        ),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose ID is divisible by 100. `score` is the distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.where(col("vec_id") % 100 == 0), embeddings
    )
    return neighbours.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table from `data_dir`."""
    return apply_runtime_conf(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def train_corpus_quality_model(documents: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a quality model on `documents` using the labels in `data_dir`, excluding the holdout set."""
    return train_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `documents` with the byte-level BPE tokenizer, returning pieces with their token IDs and a CRC-32."""
    pieces = pack_documents(
        documents, _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
