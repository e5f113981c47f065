"""Pairwise-complete ranks for rank correlation, computed in tasks of bounded size.

Rows are hashed into `home` partitions of bounded size, regardless of input file size. Values are then shuffled in
packed blocks: first to the `cell` that sorts one slice (value range) of their column, then back to the home partition
with their ranks. A frequent value gets its own odd-numbered slice, which needs no sorting; all such values of a column
and home partition share one odd-numbered cell. A rank is stored as the count of lower values minus the count of higher
values. This equals twice the mean-centred average rank and is always an integer.
"""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.errors import IntegrityError
from lendgauge.functions.syntax import array_of
from lendgauge.operators.batches import (
    unpack_array_columns,
    coalesce_batches,
    group_indices_by_key,
)
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.ordering import sample_slice_bounds

ROWS_PER_TASK = 100_000

_CELL_KEYS = ("feature", "cell")


def _unpack_binary_column(blocks: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)


class _SliceBounds(NamedTuple):
    """Ascending slice boundaries for each column, ending in infinity. The choice of boundaries never affects results."""

    cuts: list[np.ndarray]

    @property
    def shape(self) -> tuple[int, int, int]:
        """Shape of an array indexed by column, paired column and slice."""
        return len(self.cuts), len(self.cuts), 2 * max(map(len, self.cuts))

    def _columns(self, chunk: pa.Table) -> Iterator[tuple]:
        """Yield each column's non-null row indices, values, slice ids and per-row bitmasks of non-null columns."""
        columns = [
            column.to_numpy(zero_copy_only=False)
            for column in unpack_array_columns(chunk["numbers"])
        ]
        masks = sum(
            np.isfinite(values).astype(np.int64) << feature
            for feature, values in enumerate(columns)
        )
        for cuts, values in zip(self.cuts, columns, strict=True):
            valid_idx = np.flatnonzero(np.isfinite(values))
            cut_idx = np.searchsorted(cuts, values := values[valid_idx])
            yield valid_idx, values, 2 * cut_idx + (cuts[cut_idx] == values), masks[
                valid_idx
            ]

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count values by column, paired column and slice, keyed by flat index into `shape`."""
        sizes = np.zeros(self.shape, np.int64)
        for chunk in coalesce_batches(batches):
            for feature_sizes, (_, _, slices, masks) in zip(
                sizes, self._columns(chunk), strict=True
            ):
                for paired_feature, counts in enumerate(feature_sizes):
                    counts += np.bincount(
                        slices[masks & (1 << paired_feature) != 0],
                        minlength=len(counts),
                    )
        flat_idx = np.flatnonzero(sizes)
        yield pa.record_batch({"place": flat_idx, "size": sizes.ravel()[flat_idx]})

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack values into binary blocks, keyed by feature and cell for the shuffle."""
        for chunk in coalesce_batches(batches):
            record_ids = chunk["record"].to_numpy()
            partition_ids = chunk["home"].to_numpy()
            for feature, (valid_idx, values, slices, masks) in enumerate(
                self._columns(chunk)
            ):
                fields = {
                    "records": record_ids[valid_idx],
                    "homes": partition_ids[valid_idx],
                    "values": values,
                    "masks": masks,
                }
                fields["slices"] = slices.astype(np.int32)
                blocks = [
                    {"feature": feature, "cell": cell}
                    | {name: field[idx].tobytes() for name, field in fields.items()}
                    for cell, idx in group_indices_by_key(
                        np.where(slices & 1, 2 * fields["homes"] + 1, slices)
                    )
                ]
                if blocks:
                    yield pa.RecordBatch.from_pylist(blocks)


def _rank_cell(num_features: int, blocks: pa.Table) -> pa.Table:
    """Rank the values within a cell and pack the results by home partition.

    Each value gets its overall rank in the cell and, per paired column, the contribution of rows missing that column.
    """
    feature, cell = (blocks[name][0].as_py() for name in _CELL_KEYS)
    values = _unpack_binary_column(blocks, "values", np.float64)
    order = np.arange(len(values)) if cell % 2 else np.argsort(values)
    ranks = np.zeros((num_features + 1, len(values)), np.int32)
    if cell % 2 == 0:
        values = values[order]
        null_masks = ~_unpack_binary_column(blocks, "masks", np.int64)[order]
        tie_bounds = np.flatnonzero(
            np.concatenate([[True], values[1:] != values[:-1], [True]])
        )
        starts, ends = (
            side.repeat(np.diff(tie_bounds))
            for side in (tie_bounds[:-1], tie_bounds[1:])
        )
        cumulative_nulls = np.zeros(len(values) + 1, np.int32)
        # The extra last index is missing in every row, so it gives the rank over all rows.
        for paired_feature in range(num_features + 1):
            np.cumsum(null_masks & (1 << paired_feature) != 0, out=cumulative_nulls[1:])
            ranks[paired_feature] = (
                cumulative_nulls[starts] + cumulative_nulls[ends] - cumulative_nulls[-1]
            )
    record_ids = _unpack_binary_column(blocks, "records", np.int64)[order]
    slices = _unpack_binary_column(blocks, "slices", np.int32)[order]
    return pa.Table.from_pylist(
        [
            {
                "feature": feature,
                "home": partition_id,
                "records": record_ids[idx].tobytes(),
                "slices": slices[idx].tobytes(),
            }
            | {"ranks": pa.compress(ranks.take(idx, 1).tobytes(), "lz4", asbytes=True)}
            for partition_id, idx in group_indices_by_key(
                _unpack_binary_column(blocks, "homes", np.int32)[order]
            )
        ]
    )


def _sum_rank_products(slice_ranks: np.ndarray, blocks: pa.Table) -> pa.Table:
    """Sum the rank products of each column pair over one home partition."""
    num_features = len(slice_ranks)
    record_ids, record_idx = np.unique(
        _unpack_binary_column(blocks, "records", np.int64), return_inverse=True
    )
    slices = np.full((num_features, len(record_ids)), -1, np.int32)
    cell_ranks = np.zeros((num_features, len(record_ids), num_features), np.int32)
    start = 0
    for feature, packed_slices, compressed_ranks in zip(
        blocks["feature"], blocks["slices"], blocks["ranks"], strict=True
    ):
        rank_buffer = pa.decompress(
            compressed_ranks.as_buffer(),
            (num_features + 1) * packed_slices.as_buffer().size,
            "lz4",
        )
        ranks = np.frombuffer(rank_buffer, np.int32).reshape(num_features + 1, -1)
        idx = feature.as_py(), record_idx[start : start + ranks.shape[1]]
        slices[idx], cell_ranks[idx] = (
            np.frombuffer(packed_slices.as_buffer(), np.int32),
            (ranks[-1] - ranks[:-1]).T,
        )
        start += ranks.shape[1]
    if np.count_nonzero(slices >= 0) < len(record_idx):
        raise IntegrityError("Rank correlation needs row ids that do not repeat.")

    sums = []
    for i, j in combinations(range(num_features), 2):
        complete_idx = np.flatnonzero((slices[i] >= 0) & (slices[j] >= 0))
        x, y = (
            slice_ranks[a, b][slices[a][complete_idx]]
            + cell_ranks[a, :, b][complete_idx]
            for a, b in ((i, j), (j, i))
        )
        sums.append(
            {
                "i": i,
                "j": j,
                "n": len(complete_idx),
                "xy": x @ y,
                "xx": x @ x,
                "yy": y @ y,
            }
        )
    return pa.Table.from_pylist(sums)


def compute_rank_products(
    rows: DataFrame, num_features: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the rank product sums `xy`, `xx` and `yy` for each column pair i < j, over its `n` complete rows.

    `rows` must have a unique bigint `record` and at least two columns x0, x1, ... of finite doubles or nulls. It is
    scanned more than once. Each task holds the values of about `rows_per_task` rows.
    """
    row_count = max(rows.count(), 1)
    num_partitions = math.ceil(row_count / rows_per_task)
    bounds = _SliceBounds(
        sample_slice_bounds(rows, num_features, row_count, num_partitions)
    )
    rows = select_columns(
        rows,
        "record",
        numbers=array_of(f"x{feature}" for feature in range(num_features)),
    )

    slice_counts = aggregate_by(
        rows.mapInArrow(bounds.measure, "place bigint, size bigint"),
        ["place"],
        size="sum(size)",
    )
    sizes = np.zeros(bounds.shape)
    sizes.put(*(column.to_numpy() for column in slice_counts.toArrow().columns))
    slice_ranks = 2 * sizes.cumsum(2) - sizes - sizes.sum(2, keepdims=True)

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield from _sum_rank_products(
                slice_ranks, pa.Table.from_batches(non_empty_batches)
            ).to_batches()

    partitioned = with_columns(
        rows, home=f"int(pmod(xxhash64(record), {num_partitions}))"
    ).repartitionById(num_partitions, "home")
    fields = "records binary, homes binary, values binary, masks binary, slices binary"
    packed = partitioned.mapInArrow(bounds.post, f"feature long, cell long, {fields}")
    cells = packed.repartition(num_partitions, *_CELL_KEYS).groupBy(*_CELL_KEYS)
    ranked = cells.applyInArrow(
        lambda blocks: _rank_cell(num_features, blocks),
        "feature long, home long, records binary, slices binary, ranks binary",
    )
    repartitioned = with_columns(ranked, home="int(home)").repartitionById(
        num_partitions, "home"
    )
    partial_sums = repartitioned.mapInArrow(
        sum_partition_products,
        "i long, j long, n long, xy double, xx double, yy double",
    )
    return aggregate_by(
        partial_sums,
        ["i", "j"],
        **{name: f"sum({name})" for name in partial_sums.columns[2:]},
    )
