"""Pack tokenized documents into training sequences using shortest-pack-first packing (Krell et al., 2021).

The packing plan is built from a histogram of piece lengths, whose size depends only on the sequence length.
Each piece is then matched to its placement by its rank among pieces of the same length.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardloom.llm.byte_bpe import ID_TYPE, load_encoder
from wardloom.llm.columns import to_valid_utf8
from wardloom.session import create_local_df, materialize, parse_schema

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, n_pieces long, skip long, take long, first_sequence long, offset long"


class Placement(NamedTuple):
    """Assignment of consecutively ranked pieces of one length to consecutive sequences, one each, at `offset`.

    For each piece, the first `skip` token IDs are skipped and the next `take` are placed.
    """

    length: int
    first_rank: int
    n_pieces: int
    skip: int
    take: int
    first_sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.005,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a training sequence.

    Returns one row per piece: the document ID, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.
    Each document is encoded as its token IDs followed by `end_id`, and every token belongs to exactly one
    piece. `ids` stores the tokens as little-endian uint32 values. Sequences are numbered from 0, filled
    contiguously from offset 0, and independent of the input partitioning.

    Null or empty text is encoded as just `end_id`. Long text fills whole sequences before its remainder is
    packed. All rows are packed, including those with null or duplicate IDs. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = documents.select(
        col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    pieces = materialize(
        _tokenize_and_split(texts, tokenizer_file, capacity, end_id), compression="zstd"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = plan_packs(histogram, capacity, max_padding)
    plan = create_local_df(
        documents.sparkSession, map(Placement._asdict, placements), _PLACEMENT_SCHEMA
    )
    relative_rank = col("rank") - col("first_rank")
    joined = _rank_within_length(pieces, histogram).join(broadcast(plan), "length")
    first_byte, n_bytes = (
        (col(name) * ID_TYPE.itemsize).cast("int") for name in ("skip", "take")
    )
    return joined.where(
        (relative_rank >= 0) & (relative_rank < col("n_pieces"))
    ).select(
        col("id").alias(id_column),
        (col("start") + col("skip")).alias("start"),
        col("take").alias("length"),
        "doc_tokens",
        (col("first_sequence") + relative_rank).alias("sequence_id"),
        "offset",
        substring("ids", first_byte + 1, n_bytes).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, the piece start `offsets`, `n_tokens` and the padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        padded.alias("ids"),
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs, opening new packs when none has room.

    Packs with the same pattern of lengths are tracked as one entry with a count. Once opening more packs would
    exceed the `max_padding` ratio, a piece that does not fit is split to fill the shortest pack and its
    remainder is requeued.

    No iteration increases the total number of pending entries and open patterns, so the plan size is bounded
    by a function of `capacity`, regardless of the number of pieces.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and less than 1.")
    n_tokens = sum(length * n_pieces for length, n_pieces in histogram.items())
    max_packs = max(
        -(-n_tokens // capacity), math.floor(n_tokens / capacity / (1 - max_padding))
    )
    pending = sorted(
        (-length, length, 0, n_pieces) for length, n_pieces in histogram.items()
    )
    open_packs: list[tuple[int, int, int]] = []
    placements, n_opened = [], 0
    while pending:
        priority, length, rank, n_pieces = heapq.heappop(pending)
        remaining = -priority
        if n_opened < max_packs and (
            not open_packs or open_packs[0][0] + remaining > capacity
        ):
            offset, sequence_id = 0, n_opened
            n_packs = min(-(-n_pieces // (capacity // remaining)), max_packs - n_opened)
            n_opened += n_packs
        else:
            offset, sequence_id, n_packs = heapq.heappop(open_packs)
        n_placed = min(n_pieces, n_packs)
        take = min(remaining, capacity - offset)
        placements.append(
            Placement(
                length, rank, n_placed, length - remaining, take, sequence_id, offset
            )
        )
        if offset + take < capacity:
            heapq.heappush(open_packs, (offset + take, sequence_id, n_placed))
        if n_placed < n_packs:
            heapq.heappush(
                open_packs, (offset, sequence_id + n_placed, n_packs - n_placed)
            )
        if take < remaining:
            heapq.heappush(pending, (take - remaining, length, rank, n_placed))
        if n_placed < n_pieces:
            heapq.heappush(
                pending, (priority, length, rank + n_placed, n_pieces - n_placed)
            )
    return placements


def _tokenize_and_split(
    texts: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    tokenizer_json = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = StructType([texts.schema["id"], *parse_schema(_PIECE_SCHEMA)])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_json.value)
        end_token = np.array([end_id], ID_TYPE)
        for batch in filter(len, batches):
            pieces = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = np.concatenate([*encoder.encode(text), end_token], dtype=ID_TYPE)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (row_index, start, len(piece), len(ids), piece.tobytes())
                    )
            row_indices, *columns = map(pa.array, zip(*pieces, strict=True))
            yield pa.record_batch(
                [batch["id"].take(row_indices), *columns], schema.names
            )

    return texts.mapInArrow(tokenize_batches, schema)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a contiguous, zero-based `rank` within each piece length.

    To avoid skew, frequent lengths are hashed into buckets that are numbered separately. Both the bucket
    count and the bucket size grow only with the square root of the number of pieces of that length.
    """
    bucket_counts = (
        {"length": length, "n_buckets": math.isqrt(n_pieces)}
        for length, n_pieces in histogram.items()
    )
    bucket_counts = broadcast(
        create_local_df(
            pieces.sparkSession, bucket_counts, "length long, n_buckets long"
        )
    )
    piece_hash = xxhash64("id", "start", "doc_tokens")
    bucketed = pieces.join(bucket_counts, "length").withColumn(
        "bucket", pmod(piece_hash, col("n_buckets"))
    )
    n_earlier = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", n_earlier.alias("n_earlier"))
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        piece_hash, "id", "start", "ids"
    )
    numbered = bucketed.withColumn("number", row_number().over(bucket_window)).join(
        offsets, ["length", "bucket"]
    )
    return numbered.select(
        *pieces.columns, (col("n_earlier") + col("number") - 1).alias("rank")
    )
