"""Remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a weak signal, since a single large site can inflate it. Each line's distinct site
count is estimated with a HyperLogLog sketch and computed exactly only when it is near the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardloom.llm.columns import bind, row_key, to_valid_utf8
from wardloom.llm.joins import salted_join, join_document_results
from wardloom.session import materialize

MIN_SITES = 4

_WHITE_SPACE = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = 10,
    keep_first: bool = False,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from each document and add `n_removed_lines`.

    Text is split on line feeds, and lines are trimmed for comparison. Remaining lines keep their content
    and order. Blank lines are never removed. Each sketch has `2 ** sketch_bits` registers. With
    `keep_first`, each boilerplate line is retained in the lowest-id document that contains it, so a
    widely syndicated article is not lost entirely.

    All rows are preserved, and null text becomes empty. Rows with a null site are cleaned but do not add to
    site counts. Null and duplicate ids are allowed, and duplicate rows get the same result. Other columns
    pass through, except that an existing `n_removed_lines` is overwritten. Empty input gives empty output.
    """
    key = row_key(id_column, text_column)
    all_lines = split(to_valid_utf8(text_column), "\n")
    site_hash = when(col(site_column).isNotNull(), xxhash64(site_column))
    trimmed = btrim("line", lit(_WHITE_SPACE))
    split_docs = documents.select(
        key.alias("key"), site_hash.alias("site"), all_lines.alias("lines")
    )
    lines = split_docs.select(
        "key", "site", posexplode("lines").alias("place", "line")
    ).where(trimmed != "")
    lines = materialize(
        lines.select("key", "site", "place", unhex(md5(trimmed)).alias("line_hash"))
    )

    boilerplate_hashes = _find_boilerplate_lines(lines, min_sites, sketch_bits)
    lines_to_drop = salted_join(
        lines, boilerplate_hashes, ["line_hash"], spread_by="key", how="left_semi"
    )
    if keep_first:
        lines_to_drop = materialize(lines_to_drop)
        first_occurrences = lines_to_drop.groupBy("line_hash").agg(
            F.min("key").alias("key")
        )
        lines_to_drop = lines_to_drop.join(
            first_occurrences, ["line_hash", "key"], "left_anti"
        )
    drop_indices_by_doc = materialize(
        lines_to_drop.groupBy("key").agg(collect_set("place").alias("places"))
    )

    def build_output_columns(indices: Column) -> dict[str, Column]:
        return {
            text_column: when(indices.isNull(), to_valid_utf8(text_column)).otherwise(
                _drop_lines_at(all_lines, indices)
            ),
            "n_removed_lines": coalesce(array_size(indices), lit(0)).cast("long"),
        }

    return join_document_results(
        documents, key, drop_indices_by_doc, build_output_columns
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hashes of lines that appear on at least `min_sites` distinct sites.

    Sketches are built map-side and merged, so even a very frequent line costs only one sketch per task.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    margin = max(1.0, min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("estimate"))
    candidates = materialize(approx_counts.where(col("estimate") >= min_sites - margin))
    is_certain = col("estimate") > min_sites + margin
    borderline = salted_join(
        lines,
        candidates.where(~is_certain),
        ["line_hash"],
        spread_by="key",
        how="left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.where(col("n_sites") >= min_sites).select("line_hash")
    return materialize(
        candidates.where(is_certain).select("line_hash").union(confirmed)
    )


def _drop_lines_at(all_lines: Column, drop_indices: Column) -> Column:
    def filter_and_join(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return bind(all_lines, filter_and_join)
