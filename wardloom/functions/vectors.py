"""Convert batches of equal-length vectors between Arrow and NumPy within Spark tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Packs many rows into one: a column-major matrix and each row's class index, both as raw bytes.
BLOCK_SCHEMA = "matrix binary, targets binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow lists of doubles to a matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_block(matrix: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Serialize to a single `BLOCK_SCHEMA` row to avoid per-value conversion between Spark and Python."""
    return pa.record_batch(
        {
            "matrix": [matrix.tobytes("F")],
            "targets": [targets.astype(np.int32).tobytes()],
        }
    )


def from_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `BLOCK_SCHEMA` rows and concatenate them into one matrix and one target array."""
    columns, targets = [], []
    for batch in batches:
        for matrix, class_indices in zip(
            batch["matrix"], batch["targets"], strict=True
        ):
            targets.append(np.frombuffer(class_indices.as_buffer(), np.int32))
            columns.append(
                np.frombuffer(matrix.as_buffer(), dtype).reshape(-1, len(targets[-1]))
            )
    if not targets:
        return np.empty((0, 0), dtype), np.empty(0, int)
    return np.hstack(columns).T, np.concatenate(targets, dtype=int)
