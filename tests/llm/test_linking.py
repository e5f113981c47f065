"""Tests for connected components and within-bucket comparisons against brute-force results."""

import random

import numpy as np
import pytest

from lendgauge.llm.components import EDGE_SCHEMA, connected_components
from lendgauge.llm.linking import TILE_WEIGHT, find_spanning_edges, tile_buckets
from tests.llm.support import reference_connected_components

pytestmark = pytest.mark.background


def test_finds_components_of_path_star_and_random_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    edges = {(node + 1, node) for node in range(200)} | {
        (999, node) for node in range(300, 400)
    }
    edges |= {
        tuple(sorted(rng.sample(range(-300, 0), 2), reverse=True)) for _ in range(200)
    }
    expected = reference_connected_components(
        set().union(*edges), lambda a, b: (max(a, b), min(a, b)) in edges
    )

    result = connected_components(
        session.createDataFrame(sorted(edges), EDGE_SCHEMA)
    ).collect()
    assert sorted(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_splits_skewed_bucket_into_bounded_tiles_without_losing_edges(spark):
    size = 3 * TILE_WEIGHT
    members = spark.range(size).selectExpr(
        "7L AS bucket", "id % 2 = 0 AS resident", "id AS node", "id DIV 2 AS item"
    )
    assert (
        tile_buckets(members, "1")
        .groupBy("tile")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 2 * TILE_WEIGHT
    )

    def build_equality_matcher(items):
        return lambda left, right: np.asarray(items)[left] == np.asarray(items)[right]

    assert set(find_spanning_edges(members, build_equality_matcher).collect()) == {
        (node + 1, node) for node in range(0, size, 2)
    }
