"""A count-min sketch for detecting possibly duplicated keys (Cormode and Muthukrishnan 2005).

Each key increments one counter per row, and its estimate is the minimum of those counters. The sketch never
underestimates, so an estimate of one guarantees that the key is unique. Counters therefore saturate at two, and the
final sketch stores one bit per counter.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import Ragged, sum_counts_by_key, run_offsets, splitmix64

ROWS = 3

# Counters per key in each row, sized for a false positive rate of about 1% on unique keys.
_COUNTERS_PER_KEY = 4
_COUNTERS_PER_STRIPE = 2**16


def _counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash each 64-bit key to a counter index in every row."""
    rows = np.arange(ROWS, dtype=np.uint64)[:, None]
    return (
        splitmix64(keys.view(np.uint64) + splitmix64(rows + 1)) % width + rows * width
    ).view(np.int64)


class CountMinSketch(NamedTuple):
    """A bitmap with one bit per counter, set if the counter reached two."""

    bits: np.ndarray

    def estimates(self, keys: np.ndarray) -> np.ndarray:
        """Return 1 for keys that are definitely unique and 2 otherwise. Only valid for keys added to the sketch."""
        indices = _counter_indices(keys, 8 * len(self.bits) // ROWS)
        return 1 + (self.bits[indices >> 3] >> (indices & 7) & 1).min(0)


def _emit_increments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's counter increments per stripe as two-byte positions. A hot key is emitted at most twice."""
    unit_counts = (
        pa.table({"key": batch["key"], "n": np.ones(len(batch), np.int64)})
        for batch in batches
    )
    for counts in sum_counts_by_key(unit_counts, ["key"]):
        keys = counts["key"].to_numpy().repeat(np.minimum(counts["n"].to_numpy(), 2))
        stripes, positions = np.divmod(
            np.sort(_counter_indices(keys, width), axis=None), _COUNTERS_PER_STRIPE
        )
        offsets = run_offsets(stripes)
        yield pa.record_batch(
            {
                "strip": stripes[offsets[:-1]],
                "data": Ragged(positions.astype("<u2"), offsets).to_bytes(),
            }
        )


def _build_stripe_bitmaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stripes = defaultdict(lambda: np.zeros(_COUNTERS_PER_STRIPE, np.uint8))
    for batch in batches:
        for stripe, data in zip(*batch.to_pydict().values(), strict=True):
            positions, counts = np.unique(
                np.frombuffer(data, "<u2"), return_counts=True
            )
            stripes[stripe][positions] = np.minimum(
                stripes[stripe][positions] + counts, 2
            )
    for stripe, counters in stripes.items():
        yield pa.record_batch(
            {
                "strip": [stripe],
                "data": [np.packbits(counters > 1, bitorder="little").tobytes()],
            }
        )


def build_sketch(keys: DataFrame, max_bytes: int) -> CountMinSketch:
    """Build a sketch of the non-null bigint column `key`.

    The sketch grows with the row count up to `max_bytes`, after which its false positive rate increases.
    """
    stripes_per_row = max(
        min(
            _COUNTERS_PER_KEY * keys.count() // _COUNTERS_PER_STRIPE + 1,
            8 * max_bytes // (ROWS * _COUNTERS_PER_STRIPE),
        ),
        1,
    )
    schema = "strip bigint, data binary"
    increments = keys.mapInArrow(
        partial(_emit_increments, stripes_per_row * _COUNTERS_PER_STRIPE), schema
    )
    bits = np.zeros((ROWS * stripes_per_row, _COUNTERS_PER_STRIPE // 8), np.uint8)
    for stripe, data in (
        increments.repartition("strip")
        .mapInArrow(_build_stripe_bitmaps, schema)
        .collect()
    ):
        bits[stripe] = np.frombuffer(data, np.uint8)
    return CountMinSketch(bits.ravel())
