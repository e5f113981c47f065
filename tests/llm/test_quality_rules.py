"""Test text statistics against brute force, and robust estimates on data with injected outliers."""

from collections import Counter

import numpy as np
import pytest

from lendgauge.llm.quality_rules import apply_quality_rules
from lendgauge.llm.queries import quality_rules
from lendgauge.llm.robust_covariance import (
    POINTS_PER_SHARD,
    RobustCovariance,
    chi_square_quantile,
)
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text, split_words

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.975, dof) for dof in (1, 2, 5, 10)]
    assert quantiles == pytest.approx([5.024, 7.378, 12.833, 20.483], abs=5e-4)


@pytest.mark.background
def test_sharded_estimate_matches_exact_concentration_steps_on_all_points(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal(
        [5, -3], [[90, 50], [50, 40]], 2 * POINTS_PER_SHARD
    )
    points = np.vstack([inliers, rng.normal([-30, 30], 8, (POINTS_PER_SHARD, 2))])
    rows = [("g", index, point.tolist()) for index, point in enumerate(points)]
    df = spark.createDataFrame(rows, "group string, point_id bigint, x array<double>")
    estimator = RobustCovariance(2)
    actual = (
        estimator.distances(df, estimator.fit(df))
        .orderBy("point_id")
        .select("distance")
        .collect()
    )

    support_points = inliers
    for _ in range(30):
        centred = points - support_points.mean(0)
        precision = np.linalg.inv(
            estimator._consistency * np.cov(support_points.T, bias=True)
        )
        distances = np.sqrt(np.einsum("ni,ij,nj->n", centred, precision, centred))
        support_points = points[
            np.argsort(distances)[: int(np.ceil(estimator.support * len(points)))]
        ]
    assert np.ravel(actual) == pytest.approx(distances, rel=0.02, abs=0.02)
    assert np.median(distances[len(inliers) :]) > 5 * np.median(
        distances[: len(inliers)]
    )


@pytest.mark.background
def test_query_matches_reference_counts_and_separates_high_and_low_quality(
    spark, data_dir
):
    result = quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    )
    rows = sorted(result.collect())
    texts = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert [row[: len(BASE_COLUMNS)] for row in rows] == sorted(
        reference_base_statistics(*row) for row in texts
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.97
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        < 0.2
    )


@pytest.mark.background
def test_outliers_are_detected_per_source_with_fallback_for_small_sources(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", "| ")

    rows = [(seed, generate_text(seed, 80), "en", "stories") for seed in range(100)]
    rows += [(seed, make_tabular_text(seed), "en", None) for seed in range(100, 135)]
    rows += [
        (200, make_tabular_text(200), "en", "stories"),
        (201, make_tabular_text(201), "en", "tiny"),
    ]
    rows += [(202, generate_text(202, 80), None, "tiny")]
    assert {
        row.doc_id
        for row in apply_quality_rules(corpus(spark, rows)).collect()
        if not row.kept
    } == {200, 201}


@pytest.mark.background
def test_correlation_outlier_is_rejected_consistently_in_groups_of_29_and_30(spark):
    def make_text(seed, n_periods, n_capitals):
        words = generate_text(seed, 300).split()
        words = [
            word.title() if index < n_capitals else word
            for index, word in enumerate(words)
        ]
        return " ".join(
            word + "." * (index < n_periods) for index, word in enumerate(words)
        )

    # Inliers have about as many capitals as periods. The outlier's counts are each in range but break the correlation.
    inliers = [
        make_text(seed, 10 + seed * 7 % 41, 10 + seed * 7 % 41 + seed % 2)
        for seed in range(200)
    ]
    sources = {"large": inliers, "29": inliers[:28], "30": inliers[:29]}
    rows = [
        (1, text, "en", source) for source, texts in sources.items() for text in texts
    ]
    rows += [
        (-len(texts) - 1, make_text(999, 42, 18), "en", source)
        for source, texts in sources.items()
    ]
    rejected = {
        row.doc_id: row.distance
        for row in apply_quality_rules(corpus(spark, rows)).collect()
        if not row.kept
    }
    assert rejected.keys() == {-201, -29, -30} and rejected[-29] == pytest.approx(
        rejected[-30], rel=0.1
    )


@pytest.mark.background
def test_edge_case_rows_and_very_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 400_000)),
        (2, "a b c\n \n \na b c\r\na b c\na a a a"),
        (3, "x " * 100),
    ]
    result = (
        apply_quality_rules(corpus(spark, rows)).select(*BASE_COLUMNS, "kept").collect()
    )
    assert Counter(row[:-1] for row in result) == Counter(
        reference_base_statistics(*row[:2]) for row in rows
    )
    assert [row.doc_id for row in result if row.kept] == [1]


@pytest.mark.background
def test_empty_table(spark):
    assert apply_quality_rules(corpus(spark, [])).collect() == []
