"""Detect license notices anywhere in a text, using only DataFrame functions.

Sliding windows with 50% overlap are hashed into MinHash bands, which are used to look up candidate
templates in a broadcast index. A candidate matches if the window contains enough of its shingles.

Templates vary widely in length, so the window size depends on the template. Shingles that appear in no
template are removed from each window. They do not affect containment, and removing them can only increase
the window's similarity to its template. Windows of ordinary prose become empty and are skipped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    lower,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardloom.llm.columns import (
    TERM_PATTERN,
    bind,
    find_all,
    is_in_sql,
    row_key,
    to_valid_utf8,
)
from wardloom.llm.joins import join_document_results
from wardloom.llm.license_notices import NOTICES, Notice
from wardloom.session import materialize

MAX_CATALOGUE_CHARS = 4_000_000


@dataclass(frozen=True)
class ScanSettings:
    """Match thresholds and MinHash LSH parameters for a license scan.

    A passage matches if it contains at least `min_percent` of a template's shingles and is at most `max_stretch`
    times as long. The number of bands is chosen to bound the false negative probability by `miss_probability`.
    """

    shingle_words: int = 3
    min_percent: int = 80
    max_stretch: float = 1.25
    rows_per_band: int = 2
    miss_probability: float = 1e-4

    def bands_needed(self, template_size: Column, window_size: Column) -> Column:
        """Return the number of bands for the worst case: a minimal match in a window full of other shingles."""
        min_overlap = ceil(template_size * self.min_percent / 100)
        min_jaccard = min_overlap / (window_size + template_size - min_overlap)
        return ceil(
            math.log(self.miss_probability) / log1p(-(min_jaccard**self.rows_per_band))
        ).cast("int")

    def shingles(self, text: Column) -> Column:
        """Hash the shingle starting at each word of a text, ignoring case and punctuation."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                return xxhash64(
                    words[start],
                    *(words[start + offset] for offset in range(1, self.shingle_words)),
                )

            last_start = size(words) - self.shingle_words
            return when(
                last_start >= 0,
                transform(sequence(lit(0), last_start), hash_shingle_at),
            ).otherwise(array())

        return bind(find_all(lower(text), TERM_PATTERN), hash_shingles)

    def bands(self, shingles: Column, n_bands: Column) -> Column:
        """Compute the LSH band keys of a shingle set."""

        def minhash(seed: Column) -> Column:
            return array_min(
                transform(shingles, lambda shingle: xxhash64(seed, shingle))
            )

        def hash_band(band: Column) -> Column:
            return xxhash64(
                *(
                    minhash(band * self.rows_per_band + row)
                    for row in range(self.rows_per_band)
                )
            )

        return transform(sequence(lit(1), n_bands), hash_band)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    settings: ScanSettings = ScanSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the sorted `licenses` detected in each row's text, and the supporting `license_matches`.

    Each match has the `license`, the index of its `notice`, its `containment`, and the word offset of its best
    window (the earliest, if tied). A match is dropped if a better match covers all its shingles,
    so that a version 3 header is not also reported as version 2. Exact ties are all reported.

    Null or empty text yields no licenses. Null and duplicate ids are allowed, and duplicate rows get the
    same result. Existing columns with either output name are replaced. Empty input returns no rows.
    """
    key = row_key(id_column, text_column)
    templates = _build_templates(documents.sparkSession, notices, settings)
    band = explode(settings.bands(col("shingles"), col("n_bands"))).alias("band")
    windows = _find_candidate_windows(
        documents.select(key.alias("key"), to_valid_utf8(text_column).alias("text")),
        templates,
        settings,
    )
    band_index = broadcast(templates.select("notice", "stride", band))
    band_matches = windows.select("*", band).join(band_index, ["stride", "band"])
    candidates = band_matches.select(
        "key", "first_word", "shingles", "notice"
    ).distinct()

    template_shingles = broadcast(
        templates.select("notice", "license", col("shingles").alias("wording"))
    )
    overlaps = candidates.join(template_shingles, "notice").withColumn(
        "found", array_intersect("wording", "shingles")
    )
    matches = overlaps.where(
        100 * size("found") >= settings.min_percent * size("wording")
    )

    def build_columns(doc_matches: Column) -> dict[str, Column]:
        doc_matches = coalesce(doc_matches, array())
        return {
            "licenses": array_distinct(doc_matches["license"]),
            "license_matches": doc_matches,
        }

    return join_document_results(
        documents, key, materialize(_select_best_matches(matches)), build_columns
    )


def _build_templates(
    spark: SparkSession, notices: Sequence[Notice], settings: ScanSettings
) -> DataFrame:
    """Compute each notice's distinct `shingles`, and the `stride` and `n_bands` of its search windows.

    A window is two strides long, so any passage up to one stride long fits entirely within some window.
    """
    if not 0 < sum(len(notice.text) for notice in notices) <= MAX_CATALOGUE_CHARS:
        raise ValueError(
            f"The notices are broadcast, so they must hold 1 to {MAX_CATALOGUE_CHARS} characters."
        )
    licenses, texts = (lit(list(values)) for values in zip(*notices, strict=True))
    catalogue = spark.range(0, 1, 1, 1).select(
        posexplode(texts).alias("notice", "text")
    )
    catalogue = catalogue.withColumns(
        {"license": licenses[col("notice")], "all": settings.shingles(col("text"))}
    )
    if short_notice := catalogue.where("size(all) = 0").first():
        raise ValueError(f"The notice {short_notice.text!r} is shorter than a shingle.")
    stride = F.pow(2, ceil(log2(size("all") * settings.max_stretch))).cast("int")
    templates = catalogue.select(
        "notice",
        "license",
        array_distinct("all").alias("shingles"),
        stride.alias("stride"),
    )
    n_bands = F.max(settings.bands_needed(size("shingles"), 2 * col("stride"))).over(
        Window.partitionBy("stride")
    )
    return materialize(templates.withColumn("n_bands", n_bands))


def _find_candidate_windows(
    texts: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """For each stride, return the windows with enough template shingles to match a template of that stride."""
    in_templates_sql = is_in_sql(
        "shingle",
        (row[0] for row in templates.select(explode("shingles")).distinct().collect()),
    )
    hashed = texts.select("key", settings.shingles(col("text")).alias("all"))
    masked = hashed.select(
        "key",
        expr(f"transform(all, shingle -> if({in_templates_sql}, shingle, NULL))").alias(
            "all"
        ),
    )
    wrapped_or_null = bind(
        col("all"),
        lambda shingles: when(array_max(shingles).isNotNull(), array(shingles)),
    )
    candidate_docs = masked.select("key", explode(wrapped_or_null).alias("all"))
    positions = array_compact(
        transform("all", lambda shingle, pos: when(shingle.isNotNull(), pos))
    )

    def build_windows(stride: int, n_bands: int, min_template_size: int) -> Column:
        def build_window_at(start: Column) -> Column:
            shingles = array_distinct(
                array_compact(F.slice("all", start + 1, 2 * stride))
            ).alias("shingles")
            size_fields = lit(stride).alias("stride"), lit(n_bands).alias("n_bands")
            return struct(start.alias("first_word"), shingles, *size_fields)

        aligned_starts = transform("places", lambda pos: pos - pos % stride)
        starts = array_union(
            aligned_starts,
            transform(aligned_starts, lambda start: greatest(start - stride, lit(0))),
        )
        min_shingles = math.ceil(settings.min_percent * min_template_size / 100)
        return F.filter(
            transform(starts, build_window_at),
            lambda window: size(window["shingles"]) >= min_shingles,
        )

    window_configs = sorted(
        templates.groupBy("stride", "n_bands").agg(F.min(size("shingles"))).collect()
    )
    return candidate_docs.withColumn("places", positions).select(
        "key", inline(concat(*(build_windows(*row) for row in window_configs)))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Collect each document's best match per notice, dropping matches subsumed by a better one."""
    containment = (size("found") / size("wording")).alias("containment")
    match = struct("license", "notice", containment, "first_word", "found")
    sort_key = struct(-size("found"), "first_word")
    best_matches = matches.groupBy("key", "notice").agg(
        min_by(match, sort_key).alias("match")
    )
    doc_matches = best_matches.groupBy("key").agg(
        sort_array(collect_list("match")).alias("matches")
    )

    def subsumes(other: Column, candidate: Column) -> Column:
        is_better = (size(other["found"]) > size(candidate["found"])) | (
            other["containment"] > candidate["containment"]
        )
        return is_better & (size(array_except(candidate["found"], other["found"])) == 0)

    maximal_matches = F.filter(
        "matches",
        lambda candidate: ~exists("matches", lambda other: subsumes(other, candidate)),
    )
    return doc_matches.select(
        "key",
        transform(
            maximal_matches, lambda candidate: candidate.dropFields("found")
        ).alias("matches"),
    )
