"""Tests for the held-out accuracy of importance resampling and for Gumbel top-k sampling."""

import numpy as np
import pyarrow as pa
import pytest

from lendgauge.llm import ngram_ratio
from lendgauge.llm.importance import resample_by_importance, select_by_importance
from lendgauge.llm.queries import good_labels, importance_resampling
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text

pytestmark = pytest.mark.background

LABEL_SCHEMA = "doc_id bigint, good boolean"


def test_separates_held_out_documents_by_quality(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = resample_by_importance(
        documents, good_labels(spark, data_dir).where("doc_id % 3 != 0")
    )
    held_out = result.join(
        spark.read.parquet(f"{data_dir}/labels.parquet").where("doc_id % 3 = 0"),
        "doc_id",
    ).collect()
    assert (
        np.mean([row.kept for row in held_out if (row.quality, row.toxic) == (1, 0)])
        > 0.97
    )
    assert np.mean([row.kept for row in held_out if row.quality == 0]) < 0.15


def test_weights_match_log_likelihood_ratio_and_ties_at_cutoff_are_kept(spark):
    texts = [
        generate_text(seed, 150).replace(" ", " grobble ", 3 * (seed % 4 == 0))
        for seed in range(24)
    ]
    labels = [seed % 4 != 0 if seed < 20 else None for seed in range(24)]
    rows = [*enumerate(texts), *enumerate(texts)]
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA)
    result = resample_by_importance(corpus(spark, rows), labels_df, size=3).collect()
    assert sum(row.kept for row in result) == 4

    def count_ngrams(doc_id):
        buckets, doc_counts, n_tokens = ngram_ratio._build_ngram_bags(
            pa.array([texts[doc_id]]), pa.array([None], pa.bool_())
        )
        is_good = labels[doc_id] is True
        is_bad = labels[doc_id] is False
        ones = np.ones(len(doc_counts.raw))
        return (
            buckets.values,
            np.array(
                [
                    doc_counts.raw,
                    doc_counts.raw * is_good,
                    ones * is_good,
                    ones * is_bad,
                ]
            ),
            n_tokens[0],
        )

    corpus_counts = np.zeros((4, 2**ngram_ratio.WORD_BITS + 2**ngram_ratio.PAIR_BITS))
    for buckets, doc_counts, _ in (count_ngrams(doc_id) for doc_id, _ in rows):
        corpus_counts[:, buckets] += doc_counts
    total_raw, total_target, total_good, total_bad = corpus_counts.sum(1)
    is_word = np.arange(corpus_counts.shape[1]) < 2**ngram_ratio.WORD_BITS
    for doc_id in (0, 1, 20, 21):
        buckets, doc_counts, n_tokens = count_ngrams(doc_id)
        raw, target, good, bad = leave_one_out_counts = corpus_counts.copy()
        leave_one_out_counts[:, buckets] -= doc_counts
        is_suspect = is_word & (
            good < 0.1 * total_good / (total_good + total_bad) * (good + bad)
        )
        odds_of_avoidance = (
            is_suspect
            * np.exp(-5)
            * ((total_good + total_bad + 1) / (total_bad + 1)) ** bad
            * 0.02**good
        )
        smoothed_raw = raw * total_target / total_raw + 10
        smoothed_target = np.maximum(
            (target + 10) / (1 + odds_of_avoidance), 1e-9 * smoothed_raw
        )
        log_ratio = doc_counts[0] @ np.log(
            (
                smoothed_target
                / smoothed_target.sum()
                / (smoothed_raw / smoothed_raw.sum())
            )[buckets]
        )
        (log_weight,) = {row.log_weight for row in result if row.doc_id == doc_id}
        assert log_weight == pytest.approx(128 * log_ratio / n_tokens, abs=2e-4)


def test_rejects_documents_with_a_few_toxic_words(spark):
    # "Grobble" is a placeholder for a toxic word that never appears in the target documents.
    rows = [
        (seed, generate_text(seed, 250).replace(" ", " grobble ", 5 * (seed % 5 == 0)))
        for seed in range(1000)
    ]
    labels = spark.createDataFrame(
        [(seed, seed % 5 != 0) for seed in range(600)], LABEL_SCHEMA
    )
    held_out = (
        resample_by_importance(corpus(spark, rows), labels)
        .where("doc_id >= 600")
        .collect()
    )
    assert np.mean([row.kept for row in held_out if row.doc_id % 5 != 0]) > 0.98
    assert np.mean([row.kept for row in held_out if row.doc_id % 5 == 0]) < 0.1


def test_detects_unseen_toxic_word_variants_by_stem(spark):
    # Each toxic document adds a different suffix to the placeholder word.
    rows = [
        (
            seed,
            generate_text(seed, 250).replace(
                " ", f" grobble{seed} ", 4 * (seed % 5 == 0)
            ),
        )
        for seed in range(500)
    ]
    labels = spark.createDataFrame(
        [(seed, seed % 5 != 0) for seed in range(200)], LABEL_SCHEMA
    )
    held_out = (
        resample_by_importance(corpus(spark, rows), labels)
        .where("doc_id >= 200")
        .collect()
    )
    assert {row.doc_id for row in held_out if not row.kept} == set(range(200, 500, 5))


def test_rejects_most_toxic_documents_with_few_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    result = importance_resampling(spark, data_dir).join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in result if not row.toxic]) > 0.99
    assert np.mean([row.kept for row in result if row.toxic]) < 0.4


def test_document_label_does_not_leak_into_its_weight(spark):
    documents = corpus(
        spark,
        [(seed, generate_text(seed, 100)) for seed in range(400)]
        + [(400, generate_text(0, 100, "qxjw"))],
    )
    other_labels = [(seed, seed % 5 != 0) for seed in range(400)]

    def compute_log_weight(label):
        labels = spark.createDataFrame([*other_labels, (400, label)], LABEL_SCHEMA)
        return (
            resample_by_importance(documents, labels)
            .where("doc_id = 400")
            .first()
            .log_weight
        )

    assert [compute_log_weight(True), compute_log_weight(False)] == pytest.approx(
        [compute_log_weight(None)] * 2, abs=0.2
    )


def test_query_keeps_the_highest_keys(spark, small_dir):
    result = importance_resampling(spark, small_dir).toPandas()
    assert len(result) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert result.key[result.kept].min() > result.key[~result.kept].max()


def test_fixed_size_sample_uses_standard_gumbel_noise(spark):
    documents = spark.range(5000).selectExpr("id AS doc_id", "'all the same' AS text")
    labels = documents.selectExpr("doc_id", "true AS good")
    result = resample_by_importance(
        documents, labels, size=1234, max_labels=100
    ).toPandas()
    assert set(result.doc_id[result.kept]) == set(result.nlargest(1234, "key").doc_id)
    noise = result.key - result.log_weight
    assert (noise.mean(), noise.var()) == pytest.approx(
        (np.euler_gamma, np.pi**2 / 6), rel=0.1
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    rows = [(seed, generate_text(seed, 300)) for seed in range(60)] + [
        (60, generate_text(60, 400_000))
    ]
    rows += [
        (seed, generate_text(seed, 3000).replace(" ", "### "))
        for seed in range(100, 130)
    ]
    labels = [(doc_id, doc_id < 100) for doc_id, _ in rows] + [
        (None, True),
        (9004, None),
        (100, True),
        (777, True),
    ]
    documents = corpus(spark, rows + EDGE_CASE_ROWS)
    selected_df = select_by_importance(
        documents, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    result = selected_df.collect()
    assert selected_df.columns == documents.columns and all(
        row.text.strip() for row in result
    )
    assert {row.doc_id for row in result} & set(range(200)) == set(range(61))


def test_without_labels_keeps_non_blank_texts_and_handles_empty_input(spark):
    no_labels = spark.createDataFrame([], LABEL_SCHEMA)
    result = resample_by_importance(corpus(spark, EDGE_CASE_ROWS), no_labels).collect()
    assert [row.kept for row in result] == [
        bool((text or "").strip()) for _, text, *_ in EDGE_CASE_ROWS
    ]
    assert select_by_importance(corpus(spark, []), no_labels).collect() == []


def test_keeps_all_documents_when_all_labels_are_negative(spark):
    labels = spark.createDataFrame([(seed, False) for seed in range(20)], LABEL_SCHEMA)
    assert (
        select_by_importance(
            corpus(spark, [(seed, generate_text(seed, 100)) for seed in range(50)]),
            labels,
        ).count()
        == 50
    )
