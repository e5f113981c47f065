"""Tests for fuzzy line deduplication against a brute-force all-pairs Levenshtein reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendgauge.llm.edit_distance import within_edit_distance
from lendgauge.llm.line_dedup import (
    EditTolerance,
    filter_duplicate_lines,
    cluster_lines,
    remove_duplicate_lines,
)
from lendgauge.llm.queries import line_dedup
from lendgauge.llm.texts import to_code_points
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    reference_connected_components,
    split_words,
)

ALPHABET = "ab é😀"


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_fuzzy_match(left, right, tolerance):
    limit = min(
        min(len(left), len(right)) // tolerance.chars_per_edit, tolerance.max_edits
    )
    return abs(len(left) - len(right)) <= limit and levenshtein(left, right) <= limit


def generate_text_pairs(n_pairs, max_length, max_edits):
    rng = random.Random(max_edits)
    texts = (
        "".join(rng.choices(ALPHABET, k=rng.randint(0, max_length)))
        for _ in range(n_pairs)
    )
    return [
        (text, apply_random_edits(text, rng.randint(0, max_edits), rng))
        for text in texts
    ]


@pytest.mark.parametrize("band", [0, 1, 3, 4, 9, 31])
def test_banded_edit_distance_matches_full_levenshtein(band):
    pairs = generate_text_pairs(400, 70, 2 * band + 2)
    limits = np.arange(len(pairs)) % (band + 1)
    code_points = to_code_points(pa.array([text for pair in pairs for text in pair]))
    result = within_edit_distance(
        code_points, 2 * np.arange(len(pairs)), 2 * np.arange(len(pairs)) + 1, limits
    )
    assert result.tolist() == [
        levenshtein(*pair) <= limit for pair, limit in zip(pairs, limits, strict=True)
    ]


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(1, 4), EditTolerance(6, 2)]
)
def test_matching_pairs_share_a_segment_key_and_pass_verification(tolerance):
    pairs = [
        pair
        for pair in generate_text_pairs(1200, 90, tolerance.max_edits + 2)
        if all(pair) and pair[0] != pair[1]
    ]
    texts = pa.array([text for pair in pairs for text in pair])
    keys = tolerance.keys(texts)[0].to_pylist()
    match_mask = tolerance.matcher(texts)(
        2 * np.arange(len(pairs)), 2 * np.arange(len(pairs)) + 1
    )
    for pair, left_keys, right_keys, is_match in zip(
        pairs, keys[::2], keys[1::2], match_mask, strict=True
    ):
        assert is_match == is_fuzzy_match(*pair, tolerance)
        assert (
            not is_match
            or {key | 1 for key in left_keys} & set(right_keys)
            or {key | 1 for key in right_keys} & set(left_keys)
        )


@pytest.mark.background
def test_keeps_only_first_line_of_each_cluster(spark):
    rng = random.Random(3)
    originals = [generate_text(seed, rng.randint(1, 9)) for seed in range(25)] + [
        "",
        "  ",
    ]
    texts = [
        [
            apply_random_edits(rng.choice(originals), rng.randint(0, 4), rng)
            for _ in range(5)
        ]
        for _ in range(50)
    ]
    lines = {line for text in texts for line in text if split_words(line)}
    clusters = reference_connected_components(
        lines, lambda a, b: is_fuzzy_match(a, b, EditTolerance())
    )
    assert len(set(clusters.values())) < len(lines) - 30

    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        removed = []
        for line_number, line in enumerate(text):
            if split_words(line) and clusters[line] in seen:
                removed.append(line_number)
            seen.add(clusters.get(line))
        expected.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(text) if n not in removed),
                removed,
            )
        )

    result = remove_duplicate_lines(
        corpus(spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)])
    )
    assert (
        sorted(result.select("doc_id", "text", "removed_lines").collect()) == expected
    )


@pytest.mark.background
def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text(1, 12_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_line),
        (2, f"x{long_line[:30_000]}y{long_line[30_000:]}z\n\nrest"),
        (3, "no id at all here!"),
    ]
    result = remove_duplicate_lines(corpus(spark, rows)).collect()
    expected_changes = {
        (2, rows[-2][1]): (2, "\nrest"),
        (None, "no id at all here"): (None, ""),
    }
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        expected_changes.get(row[:2], row[:2]) for row in rows
    )
    assert {row[name] for row in result for name in COLLIDING_COLUMNS} == {"extra"}


@pytest.mark.background
def test_filter_drops_emptied_documents_and_handles_many_lines(spark):
    numbers = "\n".join(map(str, range(60_000)))
    documents = corpus(
        spark,
        [
            (1, "head"),
            (2, "head\n \nhead"),
            (3, f"head\n{numbers}"),
            (4, None),
            (5, " "),
        ],
    )
    result = filter_duplicate_lines(documents.withColumnRenamed("x", "removed_lines"))
    expected = [
        (1, "head", "extra"),
        (3, numbers, "extra"),
        (4, None, "extra"),
        (5, " ", "extra"),
    ]
    assert (
        sorted(result.select("doc_id", "text", "removed_lines").collect()) == expected
    )


@pytest.mark.background
def test_handles_empty_input(spark):
    assert remove_duplicate_lines(corpus(spark, [])).collect() == []


@pytest.mark.background
def test_splitting_skewed_buckets_preserves_matches(spark):
    rng = random.Random(5)
    templates = [
        "a common beginning 😀 {}{}",
        "{} shared middle part {}",
        "{}{} and an ending",
    ]
    template_args = [
        ("".join(rng.choices("abcdé", k=rng.randint(0, 9))) for _ in range(2))
        for _ in range(45)
    ]
    originals = [rng.choice(templates).format(*args) for args in template_args]
    lines = sorted(
        {apply_random_edits(line, rng.randint(0, 4), rng) for line in originals * 3}
    )
    expected = reference_connected_components(
        range(len(lines)),
        lambda a, b: is_fuzzy_match(lines[a], lines[b], EditTolerance()),
    )

    clusters = cluster_lines(
        corpus(spark, list(enumerate(lines))).coalesce(2), crowded_lines=3
    )
    first_id_by_cluster = {}
    result = {
        row.doc_id: first_id_by_cluster.setdefault(row.line_class, row.doc_id)
        for row in sorted(clusters.collect())
    }
    assert result == expected and 30 < len(first_id_by_cluster) < len(lines) - 30


@pytest.mark.background
def test_query_returns_deduplicated_texts_and_removed_line_numbers(spark, tmp_path):
    rows = [
        (1, "the first long line of text\nshort"),
        (2, "shirt\nthe first long lime of text\nshort"),
        (3, None),
    ]
    corpus(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(*rows[0], [], 0), (2, "shirt", [1, 2], 2), (3, None, [], 0)]
    assert sorted(line_dedup(spark, str(tmp_path)).collect()) == expected
