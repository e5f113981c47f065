"""Ranks and running totals within groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid this, rows are first range-partitioned
into slices of roughly equal size. Sorting happens only within a *cell*, the rows of one group in one slice.
Offsets for earlier slices come from the per-cell totals, of which each group has one per slice.

The input is read more than once, so checkpoint it first if it is non-deterministic.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.syntax import column_list, over, quoted
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.joins import join_lookup
from lendgauge.schema import SEED
from lendgauge.session import MAX_SLICES, checkpoint, get_slice_count

SLICE = "_slice"
SUBSLICE = "_part"

# True for rows in a slice that `slice_with_tie_splitting` reserved for a single value.
IN_TIE_SLICE = f"{SLICE} % 2 = 1"

_SAMPLES_PER_SLICE = 32
_SAMPLES_PER_TASK = 4096
_TOP_K_SALT_BUCKETS = 32


def _estimate_slice_bounds(df: DataFrame, column: str) -> list[float]:
    """Estimate bounds that split a numeric column into roughly equal slices. The bounds never affect results.

    Each task distributes its rows over a few buckets, and each bucket yields one random sample and its row count.
    The work per task and the bucket count are fixed, whereas quantile sketches are all sent in full to one task.
    """
    num_slices = get_slice_count(df.sparkSession)
    bucket_expr = f"bigint((spark_partition_id() + rand(1)) * {_SAMPLES_PER_TASK}) % {num_slices * _SAMPLES_PER_SLICE}"
    bucketed_df = select_columns(
        df, value=f"double({quoted(column)})", lane=bucket_expr, luck="rand(1000003)"
    )
    samples = (
        aggregate_by(
            bucketed_df, ["lane"], value="min_by(value, luck)", size="count(*)"
        )
        .toArrow()
        .sort_by("value")
    )
    if samples.num_rows == 0:
        return [0.0]
    cumulative_sizes = samples["size"].to_numpy().cumsum()
    return (
        samples["value"]
        .take(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[-1] / num_slices * np.arange(1, num_slices),
            )
        )
        .to_pylist()
    )


def sample_slice_bounds(
    df: DataFrame, num_features: int, num_rows: int, num_slices: int
) -> list[np.ndarray]:
    """Sample ascending bounds that split each column x0, x1, ... roughly evenly. The last bound is infinite."""
    samples = df.sample(
        min(min(num_slices, MAX_SLICES) * _SAMPLES_PER_SLICE / num_rows, 1.0), SEED
    ).toArrow()
    feature_bounds = (
        np.sort(samples[f"x{index}"].to_numpy())[::_SAMPLES_PER_SLICE]
        for index in range(num_features)
    )
    return [
        np.append(np.unique(bounds[np.isfinite(bounds)]), np.inf)
        for bounds in feature_bounds
    ]


def _assign_slice_ids(
    df: DataFrame, column: str, lower_bounds: Sequence[float], output_column: str
) -> DataFrame:
    """Add a slice ID: the number of ascending `lower_bounds` at or below each value."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf],
        inputCol=column,
        outputCol=output_column,
        handleInvalid="keep",
    )
    return with_columns(
        bucketizer.transform(df), **{output_column: f"int({output_column})"}
    )


def slice_by_value(df: DataFrame, column: str, output_column: str = SLICE) -> DataFrame:
    """Assign slice IDs by a column of finite numbers. Equal values share a slice."""
    return _assign_slice_ids(
        df, column, sorted(set(_estimate_slice_bounds(df, column))), output_column
    )


def slice_with_tie_splitting(
    df: DataFrame, column: str, tie_position: str
) -> DataFrame:
    """Assign slice IDs, splitting very frequent values into subslices to avoid skew.

    Such a value is always a slice bound, and each bound gets its own odd-numbered slice. That slice is subdivided
    in proportion to its share of the rows, using `tie_position`, an expression in the range [0, 1).
    """
    lower_bounds = []
    subslice_counts = [1]
    for bound, frequency in Counter(_estimate_slice_bounds(df, column)).items():
        if not lower_bounds or bound > lower_bounds[-1]:
            lower_bounds += [bound, math.nextafter(bound, math.inf)]
            subslice_counts += [frequency, 1]
    subslice_expr = (
        f"int(from_json('{subslice_counts}', 'array<int>')[{SLICE}] * ({tie_position}))"
    )
    return with_columns(
        _assign_slice_ids(df, column, lower_bounds, SLICE), **{SUBSLICE: subslice_expr}
    )


def slice_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign slice IDs for any ascending sort order, including strings. Checkpoint because range bounds are sampled."""
    return checkpoint(
        with_columns(
            df.repartitionByRange(*map(quoted, columns)),
            **{SLICE: "spark_partition_id()"},
        )
    )


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
    totals: bool = True,
) -> DataFrame:
    """For each X in `sum_columns`, add X_before (its sum over the group's preceding rows) and, if `totals`, X_total.

    Each cell's offset is inserted as an extra leading row, so the data is shuffled once and needs no join.
    """
    cell_totals_df = aggregate_by(
        sliced_df, [*keys, SLICE], **{name: f"sum({name})" for name in sum_columns}
    )
    offset_exprs = {
        name: f"sum({name}) {over(keys, SLICE)} - {name}" for name in sum_columns
    }
    total_exprs = (
        {f"{name}_total": f"sum({name}) {over(keys)}" for name in sum_columns}
        if totals
        else {}
    )
    offsets_df = select_columns(
        cell_totals_df, *keys, SLICE, _leads="true", **total_exprs, **offset_exprs
    )
    if not totals:
        offsets_df = offsets_df.filter(
            " OR ".join(f"{name} != 0" for name in sum_columns)
        )

    running_window = over([*keys, SLICE], f"_leads DESC, {column_list(order_by)}")
    running_exprs = {
        f"{name}_before": f"sum({name}) {running_window} - {name}"
        for name in sum_columns
    }
    running_exprs |= {name: f"first({name}) {running_window}" for name in total_exprs}
    return (
        with_columns(
            stack([with_columns(sliced_df, _leads="false"), offsets_df]),
            **running_exprs,
        )
        .filter("NOT _leads")
        .drop("_leads", SLICE)
    )


def with_row_numbers(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add 1-based row numbers within each group."""
    cumulative_df = with_running_totals(
        with_columns(sliced_df, _one="1L"), keys, order_by, ["_one"], totals=False
    )
    return with_columns(cumulative_df, **{output_column: "_one_before + 1"}).drop(
        "_one", "_one_before"
    )


def cumulative_counts(
    values: DataFrame, keys: Sequence[str], **count_exprs: str
) -> DataFrame:
    """Compute each count X per group and distinct `value`, with X_before (its sum over lower values) and X_total."""
    histogram_df = aggregate_by(
        slice_by_value(values, "value"), [*keys, SLICE, "value"], **count_exprs
    )
    return with_running_totals(histogram_df, keys, ["value"], list(count_exprs))


def with_average_ranks(
    values: DataFrame, keys: Sequence[str], row_id: str, rank_filters: Mapping[str, str]
) -> DataFrame:
    """Rank `value` within each group. `rank_filters` maps each output column to a filter for the rows to rank among.

    Ties get their average rank. Single-value slices need no sorting, so their rows are distributed by `row_id`.
    """
    sliced_df = slice_with_tie_splitting(
        values,
        "value",
        f"pmod(xxhash64({quoted(row_id)}), {MAX_SLICES}) / {MAX_SLICES}",
    )
    cell_keys = [*keys, SLICE]
    cell_counts_df = aggregate_by(
        sliced_df,
        cell_keys,
        **{name: f"count_if({condition})" for name, condition in rank_filters.items()},
    )
    offset_exprs = {
        f"{name}_start": f"sum({name}) {over(keys, SLICE)} - if({IN_TIE_SLICE}, ({name} - 1) / 2, {name})"
        for name in rank_filters
    }

    running_window = (
        f"OVER (PARTITION BY {column_list([*cell_keys, SUBSLICE])} ORDER BY value)"
    )
    tie_window = over([*cell_keys, SUBSLICE, "value"])
    local_rank_exprs = {
        name: f"if({IN_TIE_SLICE}, 0, count_if({condition}) {running_window} - (count_if({condition}) {tie_window} - 1) / 2)"
        for name, condition in rank_filters.items()
    }
    ranked_df = join_lookup(
        with_columns(sliced_df.repartition(*cell_keys, SUBSLICE), **local_rank_exprs),
        select_columns(cell_counts_df, *cell_keys, **offset_exprs),
        cell_keys,
    )
    return with_columns(
        ranked_df, **{name: f"{name} + {name}_start" for name in rank_filters}
    ).drop(SLICE, SUBSLICE, *offset_exprs)


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the top k rows of each group, for k up to 1,000.

    Within that limit, Spark keeps only each task's top rows before a shuffle. These are first reduced within salt
    buckets, so that no single task receives the top rows of every other task.
    """

    def limit_per_group(
        candidates_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        row_number_expr = (
            f"row_number() {over(partition_keys, f'{order_by}, {quoted(tie_breaker)}')}"
        )
        return (
            with_columns(candidates_df, _position=row_number_expr)
            .filter(f"_position <= {k}")
            .drop("_position")
        )

    salted_df = with_columns(
        df, _lane=f"pmod(xxhash64({quoted(tie_breaker)}), {_TOP_K_SALT_BUCKETS})"
    )
    return limit_per_group(
        limit_per_group(salted_df, [*keys, "_lane"]).drop("_lane"), keys
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggregations: str
) -> DataFrame:
    """Return the last row per key by the comma-separated `order_by` expressions, plus any per-key aggregations.

    Partial aggregation runs before the shuffle, so hot keys cost no more than other keys.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *aggregations)]
    last_rows_df = aggregate_by(
        df,
        keys,
        _row=f"max_by(struct({column_list(value_columns)}), struct({order_by}))",
        **aggregations,
    )
    return last_rows_df.select(*map(quoted, keys), F.expr("_row.*"), *aggregations)
