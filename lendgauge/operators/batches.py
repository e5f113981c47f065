"""Helpers for processing a partition in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 16 * 2**20


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of roughly `target_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def unpack_array_columns(arrays: pa.ChunkedArray) -> list[pa.Array]:
    """Unpack one array per row into separate columns. Spark converts one array column much faster than many columns."""
    values = arrays.combine_chunks().flatten()
    column_count = len(values) // len(arrays)
    return [
        values.take(np.arange(index, len(values), column_count))
        for index in range(column_count)
    ]


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group row indices by non-negative integer key, with both keys and indices in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return zip(
        keys[order[group_starts]].tolist(),
        np.split(order, group_starts)[1:],
        strict=True,
    )
