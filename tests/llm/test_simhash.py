"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from lendgauge.llm.queries import simhash_groups
from lendgauge.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    corpus,
    generate_text,
    reference_connected_components,
    split_words,
)

pytestmark = pytest.mark.background


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_clusters_match_brute_force_connected_components(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    signed = [value - 2**63 for value in values]
    expected = reference_connected_components(
        set(signed), lambda a, b: hamming_distance(a, b) <= distance
    )

    actual = cluster_fingerprints(
        spark.createDataFrame([(value,) for value in signed], "fingerprint bigint"),
        distance,
    )
    assert sorted(actual.collect()) == sorted(
        (value, expected[value]) for value in signed
    )


def test_query_matches_brute_force(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in documents}
    groups = reference_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(simhash_groups(spark, small_dir).collect()) == expected


def test_edge_case_rows_and_very_long_texts(spark):
    long_text = generate_text(1, 80_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text.upper()} more"),
        (3, "a tied vote here"),
        (4, "No  id at\nall here"),
    ]
    components = {9002: 9001, 9003: 9001, 2: 1}
    expected = Counter(
        (
            doc_id,
            fingerprint(text),
            components.get(doc_id, doc_id) or (4 if text else 9001),
        )
        for doc_id, text, *_ in rows
    )
    actual = find_near_duplicate_groups(corpus(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    documents = corpus(spark, EDGE_CASE_ROWS)
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        [9001, None, 9004, 9004, 9005, -7]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
