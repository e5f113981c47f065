"""Test spelling variant detection against a brute-force comparison of all word pairs."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lendgauge.llm.corpus import BROADCAST_BYTES_KEY
from lendgauge.llm.fm_index import LEFT, RIGHT, WordIndex
from lendgauge.llm.spelling import group_spellings, extract_letter_runs
from lendgauge.llm.texts import to_code_points
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    corpus,
    is_one_edit_apart,
    reference_spelling_groups,
)

pytestmark = pytest.mark.background


def generate_words(seed, alphabet, count, max_length):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def make_occurrences_df(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, times int")
    return df.selectExpr(
        "explode(array_repeat(word, times)) AS word",
        *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS),
    )


@pytest.mark.parametrize(
    ("letters", "longest"), [("a", 40), ("ab", 9), ("abc", 6), ("a\x00é漢😀$xy", 4)]
)
def test_search_schemes_find_each_single_edit_pair_exactly_once(letters, longest):
    words = generate_words(longest, letters, 400, longest)
    query_ids = np.arange(len(words))
    indexed_ids = np.flatnonzero(np.arange(len(words)) % 5)
    index = WordIndex(to_code_points(pa.array(words)), indexed_ids)
    searches = (
        index.search(query_ids, *scheme)
        for scheme in product((LEFT, RIGHT), (False, True))
    )
    actual = Counter(
        pair for search in searches for pairs in search for pair in zip(*pairs)
    )
    single_edit_pairs = (
        (a, b)
        for a in query_ids
        for b in indexed_ids
        if is_one_edit_apart(words[a], words[b])
    )
    assert actual and actual == Counter(
        (a, b) for a, b in single_edit_pairs if len(words[a]) >= len(words[b])
    )


def test_skewed_prefixes_and_suffixes_match_brute_force_with_tiling_and_shuffle_joins(
    spark,
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    stems = generate_words(1, "abé", 300, 5)
    words = [
        *stems,
        *(f"common{stem}" for stem in stems),
        *(f"{stem}shared" for stem in stems),
    ]
    counts = {word: rng.choice([1, 2, 2, 3, 4, 8, 16, 32]) for word in words}
    result = group_spellings(
        make_occurrences_df(session, counts),
        min_length=2,
        dominance=2,
        tile_letters=300,
    )
    assert sorted(map(tuple, result.collect())) == reference_spelling_groups(
        counts, 2, 2
    )


def test_chains_ties_and_long_words(spark):
    long_word = "long" * 300
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinn": 20,
        "spelinnn": 2,
        "spellings": 201,
        "spellin": 1,
    }
    counts |= {
        "tiedworz": 20,
        "tiedworé": 20,
        "tiedword": 2,
        "short": 99,
        long_word: 20,
        f"{long_word}s": 2,
    }
    result = sorted(
        map(
            tuple,
            group_spellings(
                make_occurrences_df(spark, counts | {None: 5, "": 5})
            ).collect(),
        )
    )
    assert result == reference_spelling_groups(counts)
    assert {
        ("spelinnn", "spelinn", "spelling", 2, 1, 20),
        ("tiedword", "tiedworz", "tiedworz", 2, 2, 20),
    } < set(result)


def test_extracts_letter_runs_from_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS[:3], (1, "ÉCOLE's ×2 Āb"), (None, "A " * 50_000)]
    runs = Counter(map(tuple, extract_letter_runs(corpus(spark, rows)).collect()))
    assert runs == {
        (1, "École"): 1,
        (1, "s"): 1,
        (1, "×"): 1,
        (1, "b"): 1,
        (None, "a"): 50_000,
    }


def test_empty_table(spark):
    assert group_spellings(extract_letter_runs(corpus(spark, []))).collect() == []
