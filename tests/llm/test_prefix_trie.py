"""Test the prefix trie against a tuple-based reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lendgauge.llm.corpus import BROADCAST_BYTES_KEY
from lendgauge.llm.count_min import build_sketch
from lendgauge.llm.id_lists import sha256_of_ids
from lendgauge.llm.prefix_trie import build_prefix_trie
from lendgauge.llm.queries import build_trie_report
from tests.llm.support import COLLIDING_COLUMNS, reference_trie

pytestmark = pytest.mark.background


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in (*COLLIDING_COLUMNS, "depth", "digest", "owner", "length")
        ),
    )


def assert_trie_matches_reference(spark, conversations):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids = spark.createDataFrame(list(zip(conversations)), "conv_id bigint")
    nodes = build_trie_report(make_turns_df(spark, rows), conv_ids).collect()
    assert Counter(tuple(row[:8]) for row in nodes) == reference_trie(conversations)


def generate_branching_conversations(seed, count, max_turns):
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "größer 漢"),
        ("use", "rhi"),
        ("", ""),
    ]
    ids = rng.sample(range(-50, 100_000), count)
    return {
        conv_id: rng.choices(turns, (6, 2, 2, 1, 1), k=rng.randint(0, max_turns))
        for conv_id in ids
    }


def test_branching_trie_with_long_conversations_matches_reference(spark):
    turns = [("user", f"turn {index}") for index in range(700)]
    large_turns = [("user", "x" * 300_000 + suffix) for suffix in "aab"]
    extras = {
        200_001: turns,
        200_000: turns[:400],
        200_002: [*turns[:650], ("user", "else")],
        200_003: turns[::-1],
    }
    assert_trie_matches_reference(
        spark,
        generate_branching_conversations(1, 300, 6)
        | extras
        | {200_010 + index: [turn] for index, turn in enumerate(large_turns)},
    )


def test_undersized_sketch_and_shuffle_joins_match_reference(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    assert_trie_matches_reference(
        session, generate_branching_conversations(2, 1500, 40)
    )


def test_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "b", "x"),
        (1, 0, "a", "y"),
        (1, 5, "c", "z"),
        (1, 5, "c", "z"),
    ]
    rows += [(None, 1, "", ""), (None, 2, "a", "y"), (None, 3, "a", "alone")]
    trie = build_prefix_trie(make_turns_df(spark, rows))
    nodes = trie.nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "saved_tokens", "turn", "role"
    ).collect()
    shared = [
        (1, 0, None, 2, 1, None, None),
        (1, 1, 1, 2, 1, None, ""),
        (1, 2, 1, 2, 1, 0, "a"),
    ]
    unshared = [
        (1, 3, 1, 1, 0, 0, "b"),
        (1, 4, 1, 1, 0, 5, "c"),
        (1, 5, 1, 1, 0, 5, "c"),
        (None, 3, 1, 1, 0, 3, "a"),
    ]
    assert Counter(map(tuple, nodes)) == Counter(shared + unshared)
    assert set(map(tuple, trie.endings.collect())) == {(1, 1, 5), (None, None, 3)}


@pytest.mark.parametrize("conversations", [{}, {7: [("user", "hi")]}])
def test_zero_or_one_conversation(spark, conversations):
    assert_trie_matches_reference(spark, conversations)


def test_sketch_detects_most_unique_keys_and_never_marks_duplicates_unique(spark):
    keys = spark.range(60_000).selectExpr("if(id < 50000, id, id % 100) AS key")
    large_sketch_counts, small_sketch_counts = (
        build_sketch(keys, limit).estimates(np.arange(50_000)) for limit in (2**20, 0)
    )
    assert (large_sketch_counts[:100] == 2).all() and (
        small_sketch_counts[:100] == 2
    ).all()
    assert (
        (large_sketch_counts[100:] == 1).mean()
        > 0.98
        > (small_sketch_counts[100:] == 1).mean()
        > 0.5
    )


def test_chunked_id_list_checksum_matches_full_list_checksum(spark):
    ids = range(-70_000, 70_000, 3)
    df = spark.range(ids.start, ids.stop, ids.step).selectExpr("'all' AS name", "id")
    expected = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert sha256_of_ids(df, ["name"], "id").collect() == [("all", expected)]
