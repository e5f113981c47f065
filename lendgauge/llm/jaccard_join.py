"""Exact Jaccard self-join of word shingle sets, using adaptive multi-match prefix filtering.

Identical sets are deduplicated, then partitioned into bounded blocks that co-locate sets with the same *hub*: the most
representative set containing their most frequent prefix token. Each task filters and verifies the candidate pairs in
one *tile*: the sets from two blocks that share prefix tokens.

The join runs in two passes. The first compares each block only with itself and its hubs, which connects even a very
large group of near-duplicates in linear time. The second covers every unconnected pair whose first common token occurs
early enough in both sets, so no connection is missed. Tasks return spanning edges rather than all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of
from lendgauge.llm.adaptive_prefixes import PrefixFilter
from lendgauge.llm.arrays import Ragged, run_offsets, rebatch_by_key
from lendgauge.llm.components import EDGE_SCHEMA, Forest, connected_components
from lendgauge.llm.corpus import build_lookup
from lendgauge.llm.shingle_sets import POSTINGS_PER_SHARD, ShingleSets
from lendgauge.llm.texts import pin_text_results
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.session import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Approximate number of sets per block. A large set counts once per `_SHINGLES_PER_SET` shingles.
SETS_PER_BLOCK = 256
_SHINGLES_PER_SET = 2048


def _add_prefixes(shared_sets: DataFrame, prefixes: PrefixFilter) -> DataFrame:
    def choose_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix_columns = prefixes.choose(
                batch["size"].to_numpy(), Ragged.from_lists(batch["frequencies"])
            )
            yield pa.record_batch(
                {name: batch[name] for name in ("node", "size", "shingles")}
                | prefix_columns
            )

    schema = "node bigint, size bigint, shingles array<bigint>, matches bigint, prefix bigint, indexed bigint"
    return pin_text_results(shared_sets.mapInArrow(choose_prefixes, schema))


def _build_postings(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per prefix token. `rarer` counts the preceding tokens, including those unique to the set."""
    tokens = sets.selectExpr(
        "node",
        *extra_columns,
        "indexed",
        "size - size(shingles) AS unshared",
        "posexplode(slice(shingles, 1, int(prefix))) AS (place, token)",
    )
    return select_columns(
        tokens,
        "node",
        *extra_columns,
        "token",
        indexed="place < indexed",
        rarer="unshared + place",
    )


def _positional_filter_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the postings whose token could be the first common token of two similar sets.

    In that case, all rarer tokens of both sets are in the union but not the intersection. If this puts a set below the
    threshold even against the best-case set containing the token, the posting is pruned, which avoids comparisons with
    the entire posting list regardless of its length.
    """

    def meets_threshold(union_size: str) -> str:
        return f"100 * (size - rarer) >= {min_percent} * ({union_size})"

    postings = with_columns(
        _build_postings(sets, "size").filter(meets_threshold("size")),
        indexed=meets_threshold("size + rarer"),
    )
    token_stats = aggregate_by(
        postings,
        ["token"],
        fewest="min(rarer)",
        smallest="min(size)",
        n="count(*)",
        found="any(indexed)",
    )
    bounds_lookup = build_lookup(
        token_stats.filter("n > 1 AND found").drop("n", "found"), ["token"]
    )
    filtered_postings = bounds_lookup.join_split(postings, ["node"]).filter(
        meets_threshold("greatest(size + fewest, smallest + rarer)")
    )
    return filtered_postings.select("node", "token", "indexed")


def _find_hubs(sets: DataFrame) -> DataFrame:
    """Return (node, weight, hub) for sets that share a prefix token. A token's hub has the fewest rarer tokens."""
    postings = _build_postings(
        with_columns(sets, weight=f"ceil(size / {_SHINGLES_PER_SET})"), "weight"
    )
    token_stats = aggregate_by(
        postings,
        ["token"],
        n="count(*)",
        hub="min(struct(rarer, node)).node",
        found="any(indexed)",
    )
    shared_postings = build_lookup(
        token_stats.filter("n > 1 AND found").drop("found"), ["token"]
    ).join_split(postings, ["node"])
    return checkpoint(
        aggregate_by(shared_postings, ["node", "weight"], hub="max(struct(n, hub)).hub")
    )


def _assign_blocks(nodes: DataFrame, group_expr: str, block_sets: int) -> DataFrame:
    """Assign nodes to blocks, co-locating each group as far as the block size allows. Small groups share blocks."""
    members = with_columns(nodes, family=f"xxhash64({group_expr})")
    (total_weight,) = aggregate_by(nodes, weight="coalesce(sum(weight), 1)").first()
    large_groups = aggregate_by(
        members, ["family"], parts=f"ceil(sum(weight) / {block_sets})"
    ).filter("parts > 1")
    with_part_counts = build_lookup(large_groups, ["family"]).join_split(
        members, ["node"], "left"
    )
    block_expr = f"pmod(xxhash64(family, pmod(xxhash64(node), parts)), {math.ceil(2 * total_weight / block_sets)})"
    return checkpoint(
        with_columns(with_part_counts, block=block_expr).drop("family", "parts")
    )


def _build_hub_tiles(block_assignments: DataFrame) -> DataFrame:
    """Return (node, tile) rows, with one tile per block containing its members and their hubs."""
    return select_columns(
        block_assignments, node="explode(array(node, hub))", tile="block"
    )


def _build_unresolved_tiles(
    sets: DataFrame, block_assignments: DataFrame, min_percent: int
) -> DataFrame:
    """Return (node, tile) rows so that each similar but unconnected pair shares a tile via its first common token.

    Most sets containing a token are usually in one component already. They are paired only with the blocks of sets
    outside that component, which are flagged as `apart`.
    """
    block_lookup = build_lookup(
        block_assignments.select("node", "block", "component"), ["node"]
    )
    postings = block_lookup.join_even(_positional_filter_postings(sets, min_percent))
    component_counts = aggregate_by(postings, ["token", "component"], n="count(*)")
    token_stats = aggregate_by(
        component_counts,
        ["token"],
        largest="max(struct(n, component)).component",
        components="count(*)",
    )
    unresolved_postings = build_lookup(
        token_stats.filter("components > 1").drop("components"), ["token"]
    ).join_split(postings, ["node"])
    postings = checkpoint(
        select_columns(
            unresolved_postings,
            "node",
            "token",
            "block",
            "indexed",
            apart="component != largest",
        )
    )

    candidate_blocks_expr = array_of(
        f"collect_set(block) FILTER (WHERE (indexed OR {is_indexed}) AND (apart OR {is_outside_largest}))"
        for is_indexed, is_outside_largest in product((False, True), repeat=2)
    )
    candidate_blocks = build_lookup(
        aggregate_by(postings, ["token"], blocks=candidate_blocks_expr), ["token"]
    ).join_split(postings, ["node"])
    block_pairs = select_columns(
        candidate_blocks,
        "node",
        "block",
        other="explode(blocks[2 * int(indexed) + int(apart)])",
    )
    return select_columns(
        block_pairs,
        "node",
        tile="xxhash64(least(block, other), greatest(block, other))",
    )


def _find_edges_in_tiles(
    prefixes: PrefixFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
            sets = batch[start:stop]
            components, component_indices = np.unique(
                sets["component"], return_inverse=True
            )
            left, right = prefixes.candidates(sets)
            if (
                is_unconnected := component_indices[left] != component_indices[right]
            ).any():
                left = left[is_unconnected]
                right = right[is_unconnected]
                is_similar = prefixes.verify(sets, left, right)
                forest = Forest(components)
                forest.join(
                    component_indices[left[is_similar]],
                    component_indices[right[is_similar]],
                )
                yield forest.links()


def _find_edges(
    sets: DataFrame,
    block_assignments: DataFrame,
    tiles: DataFrame,
    prefixes: PrefixFilter,
) -> DataFrame:
    """Return edges between the components in `block_assignments` that have similar sets in the same tile."""
    tiles_by_node = aggregate_by(tiles.distinct(), ["node"], tiles="collect_list(tile)")
    sets_with_tiles = build_lookup(
        tiles_by_node.join(block_assignments.select("node", "component"), "node"),
        ["node"],
    ).join_even(sets)
    members = with_columns(sets_with_tiles, tile="explode(tiles)").drop("tiles")
    sorted_members = members.repartition("tile").sortWithinPartitions(
        "tile", "size", "node"
    )
    return pin_text_results(
        sorted_members.mapInArrow(partial(_find_edges_in_tiles, prefixes), EDGE_SCHEMA)
    )


def _find_components(
    sets: DataFrame, prefixes: PrefixFilter, block_sets: int
) -> DataFrame:
    hubs = _find_hubs(sets)
    block_assignments = _assign_blocks(
        with_columns(hubs, component="node"), "hub", block_sets
    )
    initial_components = connected_components(
        _find_edges(
            sets, block_assignments, _build_hub_tiles(block_assignments), prefixes
        )
    )

    hub_lookup = build_lookup(
        select_columns(initial_components, hub="node", hub_component="component"),
        ["hub"],
    )
    node_components = hub_lookup.join_split(
        hubs.join(initial_components, "node", "left"), ["node"], "left"
    )
    node_components = with_columns(
        node_components, component="coalesce(component, node)"
    )
    block_assignments = _assign_blocks(
        node_components, "hub, component = coalesce(hub_component, hub)", block_sets
    )
    remaining_edges = _find_edges(
        sets,
        block_assignments,
        _build_unresolved_tiles(sets, block_assignments, prefixes.percent),
        prefixes,
    )
    return connected_components(remaining_edges.union(initial_components))


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_sets: int = SETS_PER_BLOCK,
    shard_postings: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning (doc_id, n_shingles, component_id) for every row.

    A document's set contains the distinct `shingle_words`-word windows of its full text, with ASCII letters
    lowercased; a shorter text forms a single shingle. Two documents are connected if their Jaccard similarity is at
    least `min_percent` percent, and `component_id` is the smallest doc_id in the connected component. `block_sets` and
    `shard_postings` only limit per-task memory.

    Null or wordless texts have no shingles and match nothing. Duplicate rows are preserved, and `component_id` is null
    only if the component has no non-null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    prefixes = PrefixFilter(min_percent)
    sets = ShingleSets(documents, shingle_words, shard_postings)
    components = _find_components(
        _add_prefixes(sets.shared(min_percent), prefixes), prefixes, block_sets
    )

    roots = select_columns(
        sets.distinct.join(components, "node", "left"),
        "digest",
        root="coalesce(component, node)",
    )
    rows = build_lookup(roots, ["digest"]).join(
        sets.rows.select("doc_id", "size", "digest"), "left"
    )
    clusters = (
        aggregate_by(
            rows.filter("size > 0"), ["root"], lowest="min(doc_id)", n="count(*)"
        )
        .filter("n > 1")
        .drop("n")
    )
    clustered_rows = build_lookup(clusters, ["root"]).join(rows, "left")
    return select_columns(
        clustered_rows,
        "doc_id",
        n_shingles="size",
        component_id="coalesce(lowest, doc_id)",
    )
