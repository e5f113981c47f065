"""Pairwise comparison within buckets of any size, without materializing all candidate pairs.

A similarity join indexes each item in some buckets (`resident` is true) and only probes others, so that any two
similar items share a bucket in which at least one is indexed. An oversized bucket is split into a grid of tiles of
bounded size. Tasks compare within tiles, skip pairs that they have already connected, and return a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import concat_ranges, slice_by_size, rebatch_by_key
from lendgauge.llm.components import EDGE_SCHEMA, Forest
from lendgauge.llm.corpus import build_lookup
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by

TILE_WEIGHT = 2048
_PAIR_BATCH_SIZE = 2**16

# Takes an array of items and returns a vectorized similarity predicate over pairs of their indices.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def tile_buckets(members: DataFrame, weight: str) -> DataFrame:
    """Split buckets into grids of tiles. Each `resident` member is indexed in one row; every member probes one column."""
    grid_sizes = aggregate_by(
        members,
        ["bucket"],
        height=f"greatest(ceil(sum(if(resident, {weight}, 0)) / {TILE_WEIGHT}), 1)",
        width=f"ceil(sum({weight}) / {TILE_WEIGHT})",
    )
    oversized_buckets = build_lookup(grid_sizes.filter("width > 1"), ["bucket"])
    with_grid_size = oversized_buckets.join_split(members, ["node"], "left").fillna(
        1, ["height", "width"]
    )
    grid_rows = with_columns(
        with_grid_size,
        y="explode(sequence(0, height - 1))",
        own_x="pmod(xxhash64(node), width)",
    )
    grid_rows = with_columns(
        grid_rows, indexed="resident AND y = pmod(xxhash64(node), height)"
    )
    grid_cells = with_columns(
        grid_rows, x="explode(if(indexed, sequence(0, width - 1), array(own_x)))"
    )
    return select_columns(
        grid_cells,
        "node",
        "item",
        "resident",
        "indexed",
        probing="x = own_x",
        tile="xxhash64(bucket, y, x)",
    )


def _find_edges_in_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        nodes, first_rows, row_to_node = np.unique(
            batch["node"], return_index=True, return_inverse=True
        )
        match_pairs = matcher(batch["item"].take(first_rows))
        tile_ids = np.asarray(batch["tile"])
        is_resident = np.asarray(batch["resident"])
        indexed_rows = np.flatnonzero(batch["indexed"])
        probe_rows = np.flatnonzero(batch["probing"])
        probe_starts = np.searchsorted(tile_ids[probe_rows], tile_ids[indexed_rows])
        probe_counts = (
            np.searchsorted(tile_ids[probe_rows], tile_ids[indexed_rows], "right")
            - probe_starts
        )

        forest = Forest(nodes)
        for chunk in slice_by_size(probe_counts, _PAIR_BATCH_SIZE):
            probes = probe_rows[concat_ranges(probe_starts[chunk], probe_counts[chunk])]
            left = row_to_node[indexed_rows[chunk]].repeat(probe_counts[chunk])
            right = row_to_node[probes]
            # A pair of `resident` members is generated in both orders, so compare only one of them.
            needs_comparison = (forest.roots[left] != forest.roots[right]) & (
                (left < right) | ~is_resident[probes]
            )
            left = left[needs_comparison]
            right = right[needs_comparison]
            is_match = match_pairs(left, right)
            forest.join(left[is_match], right[is_match])
        yield forest.links()


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, weight: str = "1"
) -> DataFrame:
    """Return (node, parent) edges that have exactly the same connected components as the full similarity graph.

    `members` has the columns bucket, resident, node and item, and is read more than once. `weight` is a SQL expression
    for an item's size relative to a typical member.
    """
    tiles = (
        tile_buckets(members, weight).repartition("tile").sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(partial(_find_edges_in_tiles, matcher), EDGE_SCHEMA)
