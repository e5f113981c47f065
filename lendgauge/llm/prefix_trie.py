"""Build a trie of conversation prefixes to measure the potential savings from prefix caching or tree packing.

Each prefix gets a 128-bit digest and is prefiltered with a count-min sketch. A prefix that the sketch proves unique
starts a *tail*, whose nodes are computed row by row without a shuffle. Only potentially shared prefixes go through an
exact aggregation.

A node's *owner* is its member with the smallest conv_id, so each conversation owns a suffix of its path. A subtree
total is therefore the sum, over its members, of the nodes they own from that depth on, which avoids iterating level by
level. Texts are hashed before any shuffle, and turns are sorted in slices to support conversations of any length.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.corpus import TEXT_EXPR, get_broadcast_limit, build_lookup
from lendgauge.llm.count_min import CountMinSketch, build_sketch
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.ordering import SLICE, with_running_totals, slice_by_range
from lendgauge.session import checkpoint

NODE_COLUMNS = (
    *(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ),
    *("n_ends", "first_end", "turn", "role", "n_bytes"),
)

_TURN_ORDER = ("is_turn", "turn", "role", "high", "low")
# Digests are derived from four sums of 32-bit hashes, which cannot overflow.
_HASH_LANE_COLUMNS = tuple(f"lane_{i}" for i in range(4))


class Trie(NamedTuple):
    """A prefix trie. `nodes` has the `NODE_COLUMNS`; `endings` maps each `member` to its final node (conv_id, depth)."""

    nodes: DataFrame
    endings: DataFrame


def _prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per conversation and depth (from 0) with its `digest`, `parent` digest and conversation `length`."""
    normalised_df = select_columns(
        turns, "conv_id", "turn", role="coalesce(string(role), '')", text=TEXT_EXPR
    )
    hash_exprs = {"high": "xxhash64(role, text)", "low": "xxhash64(1, role, text)"}
    hashed_df = with_columns(
        normalised_df, **hash_exprs, n_bytes="bigint(octet_length(text))", is_turn="1L"
    ).drop("text")
    roots_df = with_columns(conv_ids.distinct(), n_bytes="0L", is_turn="0L")
    sliced_df = with_columns(
        slice_by_range(
            checkpoint(stack([hashed_df, roots_df])), ["conv_id", *_TURN_ORDER]
        ),
        slice=SLICE,
    )

    counted_df = with_running_totals(sliced_df, ["conv_id"], _TURN_ORDER, ["is_turn"])
    depths_df = checkpoint(
        with_columns(
            counted_df,
            depth="is_turn_before + is_turn",
            length="is_turn_total",
            **{SLICE: "slice"},
        )
    )
    lane_exprs = {
        lane: f"shiftrightunsigned(xxhash64('{lane}', depth, high, low), 32)"
        for lane in _HASH_LANE_COLUMNS
    }
    sums_df = with_running_totals(
        with_columns(depths_df, **lane_exprs),
        ["conv_id"],
        ["depth"],
        _HASH_LANE_COLUMNS,
        totals=False,
    )

    def build_digest(lane_template: str) -> str:
        sums = ", ".join(map(lane_template.format, _HASH_LANE_COLUMNS))
        return f"struct(xxhash64({sums}) AS high, xxhash64(1, {sums}) AS low)"

    columns = ("conv_id", "slice", "depth", "length", "turn", "role", "n_bytes")
    return checkpoint(
        select_columns(
            sums_df,
            *columns,
            digest=build_digest("{0}_before + {0}"),
            parent=build_digest("{0}_before"),
        )
    )


def _flag_unique_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Flag prefixes that the sketch proves unique (`unique`) and those whose parent it proves unique (`in_tail`)."""
    spark = prefixes_df.sparkSession
    sketch = build_sketch(
        select_columns(prefixes_df, key="digest.high"), get_broadcast_limit(spark)
    )
    broadcast_sketch = spark.sparkContext.broadcast(tuple(sketch))

    @F.arrow_udf("boolean")
    def is_definitely_unique(keys: pa.Array) -> pa.Array:
        return pa.array(
            CountMinSketch(*broadcast_sketch.value).estimates(keys.to_numpy()) == 1
        )

    in_tail = (F.col("depth") > 0) & is_definitely_unique("parent.high")
    return prefixes_df.withColumns(
        {"in_tail": in_tail, "unique": in_tail | is_definitely_unique("digest.high")}
    )


def _build_unique_nodes(prefixes_df: DataFrame) -> DataFrame:
    """Build the nodes for prefixes that occur in exactly one conversation."""
    end_exprs = {
        "n_ends": "bigint(depth = length)",
        "first_end": "if(depth = length, conv_id, NULL)",
    }
    return with_columns(
        prefixes_df,
        n_convs="1L",
        n_children="bigint(depth < length)",
        n_leaves="1L",
        saved_tokens="0L",
        **end_exprs,
    )


def _build_shared_nodes(members_df: DataFrame) -> DataFrame:
    """Build the nodes shared by multiple conversations, given one row per shared node and member conversation."""
    is_owner = "conv_id <=> owner"
    metrics = {
        "shared": "1L",
        "borrowed": f"bigint(NOT {is_owner})",
        "saved": f"if({is_owner}, (n_convs - 1) * n_bytes, 0)",
        "leaf": f"bigint({is_owner} AND n_ends = n_convs)",
    }
    paths_df = with_running_totals(
        with_columns(members_df, **metrics, **{SLICE: "slice"}),
        ["conv_id"],
        ["depth"],
        list(metrics),
    )
    nodes_df = aggregate_by(
        paths_df,
        [
            "owner",
            "depth",
            "parent",
            "n_convs",
            "n_ends",
            "first_end",
            "role",
            "n_bytes",
        ],
        n_children="count_if(depth < length AND depth + 1 >= borrowed_total)",
        # A conversation that continues past its shared nodes contributes one leaf for its tail.
        n_leaves="sum(leaf_total - leaf_before + bigint(shared_total <= length))",
        saved_tokens="sum(saved_total - saved_before)",
        turn=f"max(turn) FILTER (WHERE {is_owner})",
    )
    return nodes_df.withColumnRenamed("owner", "conv_id")


def build_prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """Build a trie from (conv_id, turn, role, text) rows. `conv_ids` can list additional conversations with no turns.

    Each distinct prefix of (role, text) turns is a node, with the root at depth 0. A node is keyed by its `depth` and
    the smallest `conv_id` among its members; `turn` identifies the row of that conversation holding its text.
    `n_leaves` counts the leaves in its subtree. `saved_tokens` is the number of UTF-8 bytes saved across that subtree by
    storing each node once instead of once per member. `n_ends` counts the conversations that end at the node, and
    `first_end` is their smallest conv_id.

    Null roles and texts are treated as empty strings, and texts are compared in full. Null turn numbers sort first, ties
    are broken by role and text hash, and duplicate rows count as repeated turns. Null conv_ids form one conversation,
    which only owns the nodes unique to it. Other columns are ignored. With no conversations, the trie is empty and has
    no root.
    """
    conv_ids_df = turns.select("conv_id")
    prefixes_df = _prefixes(
        turns,
        (
            conv_ids_df
            if conv_ids is None
            else conv_ids_df.union(conv_ids.select("conv_id"))
        ),
    )
    flagged_df = _flag_unique_prefixes(prefixes_df)

    candidates_df = checkpoint(flagged_df.filter("NOT unique"))
    end_exprs = {
        "n_ends": "count_if(depth = length)",
        "first_end": "min(conv_id) FILTER (WHERE depth = length)",
    }
    grouped_df = aggregate_by(
        candidates_df, ["digest"], owner="min(conv_id)", n_convs="count(*)", **end_exprs
    )
    shared_lookup = build_lookup(grouped_df.filter("n_convs > 1"), ["digest"])
    resolved_df = checkpoint(
        shared_lookup.join_split(candidates_df, ["conv_id"], "left")
    )
    members_df = resolved_df.filter("n_convs > 1")
    unshared_df = resolved_df.filter("n_convs IS NULL")

    tail_starts_df = flagged_df.filter("unique AND NOT in_tail")
    branching_df = stack(
        [
            _build_shared_nodes(members_df),
            _build_unique_nodes(unshared_df),
            _build_unique_nodes(tail_starts_df),
        ]
    )
    parent_lookup = build_lookup(
        select_columns(shared_lookup.table, parent="digest", parent_owner="owner"),
        ["parent"],
    )
    with_parent_df = parent_lookup.join_split(
        checkpoint(branching_df), ["conv_id"], "left"
    )
    nodes_df = stack(
        [with_parent_df, _build_unique_nodes(flagged_df.filter("in_tail"))]
    )
    nodes_df = with_columns(
        nodes_df, parent_conv_id="if(depth > 0, coalesce(parent_owner, conv_id), NULL)"
    )

    terminal_df = stack([resolved_df, flagged_df.filter("unique")]).filter(
        "depth = length"
    )
    endings_df = select_columns(
        terminal_df, member="conv_id", conv_id="coalesce(owner, conv_id)", depth="depth"
    )
    return Trie(nodes_df.select(*NODE_COLUMNS), endings_df)
