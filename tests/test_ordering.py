"""Check partitioned ranks, running totals and quantiles against reference results, including on skewed data."""

import numpy as np
import pandas as pd
import pytest

from lendgauge.operators.frames import create_small_df
from lendgauge.operators.joins import LookupTable
from lendgauge.operators.ordering import (
    SUBSLICE,
    SLICE,
    with_average_ranks,
    cumulative_counts,
    with_row_numbers,
    slice_with_tie_splitting,
    slice_by_range,
    top_k,
)
from lendgauge.operators.quantiles import compute_quantile_cuts, quantiles
from tests.support import column, index_by_key, same


@pytest.fixture(scope="module")
def local():
    """Return a pandas DataFrame with four groups: heavily tied, narrow-range, single-row and null-keyed."""
    rng = np.random.default_rng(1)
    groups = {
        "tied": np.where(
            rng.random(3000) < 0.6, 5.0, rng.normal(5, 3, 3000).round(1) + 0.0
        ),
        "narrow": 1e9 + rng.random(1500),
        "single": np.array([-2.0]),
        None: np.array([3.0, 1.0, 1.0, 1e300]),
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    return (
        pd.DataFrame(records, columns=["name", "value"])
        .rename_axis("row_id")
        .reset_index()
    )


@pytest.fixture(scope="module")
def values(spark, local):
    return create_small_df(
        spark, local.itertuples(index=False), "row_id bigint, name string, value double"
    ).repartition(5)


def split_values_by_group(local):
    return {
        None if pd.isna(name) else name: group.value
        for name, group in local.groupby("name", dropna=False)
    }


def test_quantiles_are_exact(values, local):
    percentiles = [0, 1, 25, 50, 99, 100]
    actual = index_by_key(quantiles(values, ["name"], percentiles, 100), "name")
    for name, group in split_values_by_group(local).items():
        assert actual[name].n == len(group)
        assert actual[name].quantiles == pytest.approx(
            np.percentile(group, percentiles), rel=1e-14
        )


def test_quantile_cuts_are_distinct_and_within_range(values):
    cuts = index_by_key(compute_quantile_cuts(values, ["name"]), "name")
    assert cuts["single"].cuts == []
    assert cuts["tied"].cuts.count(5.0) == 1
    assert len(cuts["narrow"].cuts) == 9


def test_tie_splitting_bounds_subslice_size_on_skewed_data(values, local):
    sliced = (
        slice_with_tie_splitting(values, "value", "pmod(xxhash64(row_id), 1000) / 1000")
        .toArrow()
        .to_pandas()
    )
    assert sliced.groupby([SLICE, SUBSLICE]).size().max() < len(local) / 50


def test_cumulative_counts(values, local):
    groups = split_values_by_group(local)
    for row in cumulative_counts(values, ["name"], rows="count(*)").collect():
        group = groups[row.name]
        expected = ((group == row.value).sum(), (group < row.value).sum(), len(group))
        assert (row.rows, row.rows_before, row.rows_total) == expected


def test_average_ranks_among_a_subset(values, local):
    ranked_df = with_average_ranks(
        values,
        ["name"],
        "row_id",
        {"among_all": "true", "among_even": "row_id % 2 = 0"},
    )
    ranks = ranked_df.toArrow().to_pandas().sort_values("row_id")
    assert same(
        ranks.among_all.tolist(),
        local.groupby("name", dropna=False).value.rank().tolist(),
    )
    assert same(
        ranks.among_even[::2].tolist(),
        local[::2].groupby("name", dropna=False).value.rank().tolist(),
    )


def test_rows_are_numbered_across_range_slices(spark, local):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_small_df(
        session,
        local.itertuples(index=False),
        "row_id bigint, name string, value double",
    )
    numbered_df = with_row_numbers(
        slice_by_range(df, ["name", "value", "row_id"]),
        ["name"],
        ["value", "row_id"],
        "place",
    )
    assert (
        column(numbered_df, "place")
        == local.groupby("name", dropna=False).value.rank(method="first").tolist()
    )


def test_top_k_breaks_ties_by_the_given_column(values, local):
    expected = (
        local.assign(gap=(local.value - 5).abs())
        .sort_values(["gap", "row_id"])
        .groupby("name", dropna=False)
    )
    actual = top_k(values, ["name"], "abs(value - 5)", "row_id", 3)
    assert column(actual, "row_id") == sorted(expected.head(3).row_id)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_lookup_matches_null_keys_and_keeps_unmatched_rows(
    spark, values, local, broadcast_bytes
):
    codes = {"tied": 1, None: 2, "absent": 3}
    lookup_df = create_small_df(spark, codes.items(), "name string, code int")
    joined_df = LookupTable(lookup_df, ["name"], broadcast_bytes).join(values, "left")
    assert column(joined_df, "code") == [codes.get(name) for name in local.name]
