"""Exact quantiles within groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. Here, a first pass counts the rows
per group and slice to find the slices that contain the requested positions; a second pass shuffles and sorts
only those slices. Inputs are long-format tables with a non-null `value` column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of, literal, over, quoted
from lendgauge.operators.frames import (
    with_columns,
    melt_numeric,
    select_columns,
    aggregate_by,
)
from lendgauge.operators.joins import LookupTable
from lendgauge.operators.ordering import SLICE, slice_by_value

DECILES = 10

# Optional transform that replicates each sliced row once per group it belongs to.
Regroup = Callable[[DataFrame], DataFrame] | None


def compute_order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    positions: Sequence[str],
    weight: str = "1",
    regroup: Regroup = None,
) -> DataFrame:
    """Return each group's values at the given zero-based sorted positions, as the array column `picked`.

    Positions are SQL expressions over the keys, `n` (the group's total weight) and `entries` (its input row count);
    the last two are also returned. An existing slice column is reused. With `regroup`, the second pass replicates
    only the rows in slices needed by at least one group.
    """
    sliced = values if SLICE in values.columns else slice_by_value(values, "value")
    slice_keys = [*keys, SLICE]
    group_columns = [*keys, "n", "entries"]
    slice_stats = select_columns(
        aggregate_by(
            regroup(sliced) if regroup else sliced,
            slice_keys,
            _size=f"sum({weight})",
            _entries="count(*)",
        ),
        *slice_keys,
        "_size",
        _start=f"sum(_size) {over(keys, SLICE)} - _size",
        n=f"sum(_size) {over(keys)}",
        entries=f"sum(_entries) {over(keys)}",
    )
    # Each target is a requested position: its index in the result (`slot`) and its offset within the slice (`place`).
    targets_expr = f"transform({array_of(positions)}, (position, slot) -> struct(slot, position - _start AS place))"
    slice_stats = select_columns(
        slice_stats,
        *group_columns,
        SLICE,
        _targets=f"filter({targets_expr}, target -> target.place BETWEEN 0 AND _size - 1)",
    )
    target_slices = LookupTable(slice_stats.filter("size(_targets) > 0"), slice_keys)
    if regroup:
        join_keys = [name for name in slice_keys if name in sliced.columns]
        sliced = regroup(
            LookupTable(
                select_columns(target_slices.table, *join_keys).distinct(), join_keys
            ).join(sliced, "semi")
        )

    # Each run of equal values covers the offsets [_end - _size, _end) within its slice.
    runs = aggregate_by(
        target_slices.join(sliced), [*slice_keys, "value"], _size=f"sum({weight})"
    )
    runs = with_columns(runs, _end=f"sum(_size) {over(slice_keys, 'value')}")
    matches = target_slices.join_even(runs).selectExpr(
        "*", "explode(_targets) AS _target"
    )
    matches = matches.filter("_target.place BETWEEN _end - _size AND _end - 1")
    return aggregate_by(
        matches,
        group_columns,
        picked="sort_array(collect_list(struct(_target.slot, value))).value",
    )


def quantiles(
    values: DataFrame,
    keys: Sequence[str],
    numerators: Sequence[int],
    of: int | str,
    weight: str = "1",
    regroup: Regroup = None,
) -> DataFrame:
    """Return each group's `quantiles` array at the fractions numerator / of, linearly interpolated at (n - 1) * fraction.

    Positions use integer arithmetic, so a quantile that falls on an input value equals it exactly.
    """
    offsets = [f"((n - 1) * least({numerator}, {of}))" for numerator in numerators]
    positions = [
        f"least({offset} DIV {of} + {side}, n - 1)"
        for offset in offsets
        for side in (0, 1)
    ]
    interpolation_exprs = (
        f"picked[{2 * index}] + (picked[{2 * index + 1}] - picked[{2 * index}]) * ({offset} % {of} / {of})"
        for index, offset in enumerate(offsets)
    )
    order_stats = compute_order_statistics(values, keys, positions, weight, regroup)
    return select_columns(
        order_stats, *keys, "n", "entries", quantiles=array_of(interpolation_exprs)
    )


def compute_quantile_cuts(
    values: DataFrame,
    keys: Sequence[str],
    num_buckets: int = DECILES,
    of: str | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return each group's `lowest` and `highest` value, and the distinct quantiles strictly between them as `cuts`.

    `of` is an optional SQL expression that reduces the number of buckets per group.
    """
    group_quantiles = quantiles(
        values, keys, range(num_buckets + 1), of or num_buckets, weight
    )
    min_expr = "quantiles[0]"
    max_expr = f"quantiles[{num_buckets}]"
    cuts_expr = f"array_distinct(filter(quantiles, cut -> cut > {min_expr} AND cut < {max_expr}))"
    return select_columns(
        group_quantiles,
        *keys,
        "entries",
        lowest=min_expr,
        highest=max_expr,
        cuts=cuts_expr,
    )


def melt_non_null_values(
    rows: DataFrame,
    features: Sequence[str],
    /,
    *passthrough_columns: str,
    **column_exprs: str,
) -> DataFrame:
    """Unpivot numeric features to (feature, value) rows, dropping null values."""
    return melt_numeric(rows, features, *passthrough_columns, **column_exprs).filter(
        "value IS NOT NULL"
    )


def compute_median(
    values: DataFrame,
    keys: Sequence[str],
    output_col: str = "median",
    weight: str = "1",
) -> DataFrame:
    """Return the median `value` of each group."""
    return select_columns(
        quantiles(values, keys, [1], 2, weight), *keys, **{output_col: "quantiles[0]"}
    )


def compute_median_columns(
    values: DataFrame,
    keys: Sequence[str],
    pivot_values: Mapping[str, str],
    pivot_col: str = "feature",
    regroup: Regroup = None,
) -> DataFrame:
    """Return one row of medians per group. `pivot_values` maps each output column to the `pivot_col` value it covers."""
    pivot_exprs = {
        name: f"max(median) FILTER (WHERE {quoted(pivot_col)} = {literal(value)})"
        for name, value in pivot_values.items()
    }
    medians = quantiles(values, [*keys, pivot_col], [1], 2, regroup=regroup)
    return aggregate_by(
        with_columns(medians, median="quantiles[0]"), keys, **pivot_exprs
    )
