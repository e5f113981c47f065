"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendgauge.llm import jaccard_join, queries
from lendgauge.llm.adaptive_prefixes import MAX_MATCHES, PrefixFilter
from lendgauge.llm.arrays import Ragged
from lendgauge.llm.corpus import BROADCAST_BYTES_KEY
from lendgauge.llm.jaccard_join import cluster_by_jaccard
from lendgauge.llm.shingle_sets import ShingleSets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    corpus,
    generate_text,
    reference_connected_components,
    split_words,
)

pytestmark = pytest.mark.background


def brute_force_jaccard_join(rows, width, percent):
    def build_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left, right):
        overlap = len(sets[left] & sets[right])
        return overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        )

    sets = [build_shingles(row[1]) for row in rows]
    components = reference_connected_components(range(len(rows)), is_similar)
    ids_by_component = {component: [] for component in components.values()}
    for index, (doc_id, *_) in enumerate(rows):
        ids_by_component[components[index]] += [] if doc_id is None else [doc_id]
    expected = (
        (
            row[0],
            len(sets[index]),
            min(ids_by_component[components[index]], default=None),
        )
        for index, row in enumerate(rows)
    )
    return sorted(expected, key=repr)


def found(clusters):
    return sorted(map(tuple, clusters.collect()), key=repr)


def mutate_text(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choices(
            ["new", "other", words[pos]], k=rng.randrange(3)
        )
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate chains and clusters of near-duplicates above and below the threshold, many with shared boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        members = [
            generate_text(cluster_id, rng.choice([12, 40, 90]))
            + " all rights are reserved" * (cluster_id % 2)
        ]
        for _ in range(rng.choice([2, 10, 45])):
            members.append(mutate_text(rng, rng.choice(members), rng.randint(1, 3)))
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_handles_edge_case_rows_long_texts_and_pair_at_threshold(spark):
    long_text = generate_text(1, 60_000)
    words = generate_text(2, 25).split()
    boundary_rows = [
        (1, " ".join(words[:23])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[4:23])),
    ]
    short_rows = [
        (4, "One\tTWO"),
        (5, " one two "),
        (6, "one two\x00"),
        (7, "É"),
        (8, "é"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *short_rows,
        (10, long_text),
        (11, f"{long_text} more"),
        (None, long_text),
        (12, long_text[: len(long_text) // 2]),
    ]
    result = found(cluster_by_jaccard(corpus(spark, rows), 4, 85))
    assert result == brute_force_jaccard_join(rows, 4, 85)
    assert {
        (2, 17, 1),
        (3, 16, 3),
        (5, 1, 4),
        (6, 1, 6),
        (8, 1, 8),
        (9003, 0, 9003),
    } <= set(result)


def test_matches_brute_force_with_small_blocks_hot_shingles_and_shuffle_joins(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    rows = generate_near_duplicates(1) + generate_near_duplicates(1)[:20]
    clusters = cluster_by_jaccard(
        corpus(session, rows), 2, 88, block_sets=6, shard_postings=900
    )
    assert found(clusters) == brute_force_jaccard_join(rows, 2, 88)


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force_jaccard_join(list(zip(*table.to_pydict().values())), 4, 85)
    assert found(queries.jaccard_join(spark, small_dir)) == expected
    assert any(doc_id != component for doc_id, _, component in expected)


def test_prunes_candidates_whose_shared_passage_cannot_reach_threshold(spark):
    # Each synthetic text is a shared passage followed by unique words.
    # Two texts match if they have at most 17 unique words combined.
    def build_text(doc_id, n_unique_words):
        return " ".join(
            [
                *(f"w{pos}" for pos in range(103)),
                *(f"t{doc_id}x{pos}" for pos in range(n_unique_words)),
            ]
        )

    rows = list(
        enumerate(build_text(*entry) for entry in enumerate([5, 12, *[13] * 60]))
    )
    prefix_filter = PrefixFilter(85)
    sets = jaccard_join._add_prefixes(
        ShingleSets(corpus(spark, rows), 4).shared(85), prefix_filter
    )
    singleton_components = sets.selectExpr("node", "node AS block", "node AS component")
    candidate_nodes = (
        jaccard_join._build_unresolved_tiles(sets, singleton_components, 85)
        .select("node")
        .distinct()
    )
    assert sets.count() == 62 and sorted(
        row["size"] for row in sets.join(candidate_nodes, "node").collect()
    ) == [105, 112]


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(corpus(spark, [])).collect() == []


def test_prefix_extends_until_next_token_is_too_frequent():
    rare_freqs = np.full(400, 2.0)
    mixed_freqs = np.append(np.full(63, 2.0), np.full(337, 9000.0))
    result = PrefixFilter(85).choose(
        np.array([400, 400]),
        Ragged(np.append(rare_freqs, mixed_freqs), np.array([0, 400, 800])),
    )
    assert (result["matches"].tolist(), result["prefix"].tolist()) == (
        [MAX_MATCHES, 3],
        [60 + MAX_MATCHES, 63],
    )


# At a 100 percent threshold the prefix is a single token, and doubling it is never worth the cost.
@pytest.mark.parametrize(("percent", "gain"), [(50, 2), (70, 2), (85, 2), (100, 1)])
def test_adaptive_prefixes_reduce_candidates_without_losing_similar_pairs(
    percent, gain
):
    rng = random.Random(percent)
    prefix_filter = PrefixFilter(percent)
    bases = [rng.sample(range(300), rng.randint(1, 60)) for _ in range(40)]
    sets = sorted(
        ({*base[rng.randrange(3) :], rng.choice(base + [0])} for base in bases * 4),
        key=len,
    )
    tokens = pa.array(map(sorted, sets))
    sizes = np.array(list(map(len, sets)))
    adaptive_lengths = prefix_filter.choose(
        sizes, Ragged(np.full(sizes.sum(), 5.0), Ragged.from_lists(tokens).offsets)
    )
    baseline_lengths = {
        name: values - adaptive_lengths["matches"] + 1
        for name, values in adaptive_lengths.items()
    }
    adaptive, baseline = (
        pa.record_batch({"size": sizes, "shingles": tokens, **lengths})
        for lengths in (adaptive_lengths, baseline_lengths)
    )

    left, right = prefix_filter.candidates(adaptive)
    is_similar = prefix_filter.verify(adaptive, left, right)
    pairs = ((i, j) for j in range(len(sets)) for i in range(j))
    expected = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert set(zip(left[is_similar], right[is_similar])) == expected
    false_positives, baseline_false_positives = (
        len(candidates) - len(expected)
        for candidates in (left, prefix_filter.candidates(baseline)[0])
    )
    assert expected and gain * false_positives <= baseline_false_positives
