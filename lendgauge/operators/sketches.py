"""Approximate aggregates using mergeable sketches, computed in one pass over any number of tasks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of, literal
from lendgauge.operators.frames import with_columns, aggregate_by

_SALT_BUCKETS = 256


class MergeableAggregate(NamedTuple):
    """SQL for a partial aggregate and its merge step. In `merged`, {0} is a placeholder for the partial result."""

    partial: str
    merged: str = "sum({0})"


def distinct_count_sketch(value: str, precision_bits: int) -> MergeableAggregate:
    """Build a HyperLogLog distinct count with a standard error of about 2 ** (-precision_bits / 2)."""
    return MergeableAggregate(
        f"hll_sketch_agg({value}, {precision_bits})",
        "hll_sketch_estimate(hll_union_agg({0}))",
    )


def percentile_sketch(
    value: str, probabilities: Sequence[float], size: int
) -> MergeableAggregate:
    """Build a KLL aggregate returning an array of quantiles (rank error about 3 / size), or null if there are no values."""
    sketch = f"kll_merge_agg_double({{0}}, {size})"
    quantiles = f"kll_sketch_get_quantile_double({sketch}, {array_of(map(literal, probabilities))})"
    merged = f"if(kll_sketch_get_n_double({sketch}) > 0, {quantiles}, NULL)"
    return MergeableAggregate(f"kll_sketch_agg_double({value}, {size})", merged)


def aggregate_with_salting(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Aggregate by salted key, then by key, so that no single task has to merge the sketches from every partition."""
    salted_df = with_columns(df, _lane=f"spark_partition_id() % {_SALT_BUCKETS}")
    partial_df = aggregate_by(
        salted_df,
        [*keys, "_lane"],
        **{name: agg.partial for name, agg in aggregates.items()},
    )
    return aggregate_by(
        partial_df,
        keys,
        **{name: agg.merged.format(name) for name, agg in aggregates.items()},
    )
