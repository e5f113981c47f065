"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_BUFFERED_ROWS = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a run of items starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges [start, start + length), one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows that agree in all keys starts, followed by where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose sizes sum to at most `limit`. A larger item is a run of its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged(NamedTuple):
    """Rows of different lengths: row i is values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype: type | str = np.uint8) -> Self:
        """A view of a string or binary array without nulls."""
        array = array.cast(pa.large_binary())
        _, bounds, data = array.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.ListArray) -> Self:
        """A view of lists of numbers without nulls."""
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().to_numpy()),
        )

    def to_lists(self) -> pa.ListArray:
        """Each row as a list."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Each row as the bytes of its values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.row_count, buffers).cast(
            pa.binary()
        )

    @property
    def row_count(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """Where each row begins."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.row_count), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the sum of `amounts`, which has one entry per value."""
        totals = np.zeros(
            self.row_count, np.float64 if amounts.dtype.kind == "f" else np.int64
        )
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            amounts, self.starts[filled], dtype=totals.dtype
        )
        return totals

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value by the row of `table` that it numbers."""
        lengths = table.lengths[self.values]
        return Ragged(
            table.values[concat_ranges(table.starts[self.values], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def windows(self, size: int) -> "Ragged":
        """Per row, the positions in `values` at which `size` consecutive values of that row begin."""
        counts = np.maximum(self.lengths - size + 1, 0)
        return Ragged(concat_ranges(self.starts, counts), lengths_to_offsets(counts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread the information of unsigned 64-bit values over all their bits (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of a sequence in constant time. Equal spans get equal hashes, also across sequences."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
        np.cumprod(powers, out=powers)
        self._prefixes = np.zeros(len(powers), np.uint64)
        np.multiply(values, powers[:-1], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hashes of the spans [start, start + length)."""
        sums = self._prefixes[starts + lengths] - self._prefixes[starts]
        return splitmix64(sums * self._to_end[starts] * self._from_end)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by `key`, so that no key is split and most have at least `rows` rows."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group and sum(map(len, held)) + last_group >= rows:
            yield pa.concat_batches([*held, batch[:last_group]])
            held = [batch[last_group:]]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def sum_counts_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Combine tables of keys and a count `n` as far as bounded memory allows. A key may come out several times."""

    def combined(parts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(parts)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    held = []
    for table in tables:
        held.append(table)
        if sum(map(len, held)) > _MAX_BUFFERED_ROWS:
            held = [combined(held)]
            if len(held[0]) > _MAX_BUFFERED_ROWS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from combined(held).to_batches()
