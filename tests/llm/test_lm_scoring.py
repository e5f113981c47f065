"""Test unigram scores against SQL, and the neural model's gradient, normalisation and held-out likelihood."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lendgauge.llm.definitions import UNIGRAM_SCORES_SQL
from lendgauge.llm.lm_scoring import score_texts
from lendgauge.llm.log_bilinear import LogBilinear, TrainingConfig, compute_class_bounds
from lendgauge.llm.queries import lm_scores
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text, split_words


def make_random_model():
    """Build a model with seven symbols, three classes and random three-dimensional embeddings."""
    return LogBilinear(
        np.random.default_rng(1).normal(0, 0.5, (7 + 7 + 3 + 6, 3)),
        np.array([0, 1, 3, 7]),
    )


class TrainingSpy:
    """TrainingConfig wrapper that captures the fitted model for inspection."""

    def __init__(self, **settings):
        self._training = TrainingConfig(**settings)

    def fit(self, *args):
        self.model = self._training.fit(*args)
        return self.model


def assert_base_scores(actual, documents, is_held_out):
    conn = duckdb.connect()
    ids = documents["doc_id"].to_pylist()
    conn.register("documents", documents)
    conn.register(
        "folds", pa.table({"doc_id": ids, "held_out": list(map(is_held_out, ids))})
    )
    expected = sorted(conn.sql(UNIGRAM_SCORES_SQL).fetchall())
    assert [row[:5] for row in sorted(actual)] == [row[:5] for row in expected]
    assert [row.base_score for row in sorted(actual)] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


def test_gradient_matches_finite_differences_of_contrastive_loss():
    model = make_random_model()
    rng = np.random.default_rng(2)
    trigram_blocks = rng.integers(0, 6, (2, 3, 3, 3))
    symbol_noise = rng.normal(size=7)
    class_noise = rng.normal(size=3)

    def loss(weights):
        total = 0
        for block, row, column in np.ndindex(2, 3, 3):
            prev2, prev1, _ = trigram_blocks[block, row, column]
            prediction = np.append(
                (np.append(weights[prev2], weights[prev1]) @ weights[17:])[:-1], 1
            )
            symbols = trigram_blocks[block, row, :, 2]
            classes = model.classes[trigram_blocks[block, :, column, 2]]
            symbol_logits = weights[7 + symbols] @ prediction - symbol_noise[symbols]
            class_logits = weights[14 + classes] @ prediction - class_noise[classes]
            total += (
                np.logaddexp(0, [symbol_logits, class_logits]).sum()
                - symbol_logits[column]
                - class_logits[row]
            )
        return total

    deltas = 1e-6 * np.eye(model.weights.size).reshape(-1, *model.weights.shape)
    numerical_gradient = [
        (loss(model.weights + delta) - loss(model.weights - delta)) / 2e-6
        for delta in deltas
    ]
    rows, row_gradients = model.gradient(trigram_blocks, symbol_noise, class_noise)
    gradient = np.zeros_like(model.weights)
    gradient[rows] = row_gradients
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-5)
    assert not {6, 7 + 6} & set(rows)


def test_class_softmax_cost_is_near_square_root_of_vocabulary_size():
    zipf = 1 / np.arange(1, 250_001)
    bounds = compute_class_bounds(zipf)
    sizes = np.diff(bounds)
    assert (bounds[0], bounds[-1]) == (0, len(zipf)) and sizes.min() > 0
    assert len(sizes) + np.average(
        np.repeat(sizes, sizes), weights=zipf
    ) < 2 * math.sqrt(len(zipf))


def test_conditional_probabilities_sum_to_one():
    model = make_random_model()
    for history in ([], [3], [5, 2]):
        texts = (np.array([*history, next_symbol]) for next_symbol in range(7))
        total = sum(math.exp(model.log_probabilities(text)[-1]) for text in texts)
        assert total == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("shift", [-1000, 1000])
def test_log_probabilities_are_stable_under_large_bias_shifts(shift):
    model = make_random_model()
    text = np.array([3, 1, 6, 2, 0])
    expected = model.log_probabilities(text)
    model.weights[7:17, -1] += shift
    assert model.log_probabilities(text) == pytest.approx(expected, abs=1e-9)


@pytest.mark.background
def test_query_matches_sql_counts_and_beats_unigram_on_held_out_texts(spark, data_dir):
    actual = lm_scores(spark, data_dir).collect()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    assert_base_scores(
        actual, documents, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert all(row.score < 0 for row in actual)
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9


@pytest.mark.background
def test_sharded_training_learns_word_order_and_joins_out_of_vocabulary_words(spark):
    oov_word = "w" * 100
    rows = [
        (seed, f"{generate_text(seed, 3)} {oov_word} " + "red green blue black " * 20)
        for seed in range(150)
    ]
    rows += [
        (-1, "red green blue black " * 5),
        (-2, "black blue green red " * 5),
        (-3, f"{oov_word} {oov_word}s"),
    ]
    documents = corpus(spark, rows)
    actual = score_texts(
        documents,
        "doc_id < 0",
        32,
        TrainingConfig(shard_tokens=1000, batch_tokens=64, epochs=3),
    ).collect()
    assert_base_scores(
        actual, documents.select("doc_id", "text").toArrow(), lambda doc_id: doc_id < 0
    )
    by_id = {row.doc_id: row for row in actual}
    assert by_id[-1].score > by_id[-1].base_score > by_id[-2].score


@pytest.mark.background
def test_scores_match_reference_softmax_of_trained_weights(spark):
    training = TrainingSpy(batch_tokens=32, epochs=2)
    texts = [
        "the cat " * 9 + "the cut The dog",
        "the dig the cat the dog " * 3,
        "cot the zebra",
        "",
    ]
    actual = score_texts(
        corpus(spark, list(enumerate(texts))), "doc_id > 1", 5, training
    ).collect()
    classes = training.model.classes
    counts = Counter(split_words(" ".join(texts[:2]).lower()))
    contexts, targets, class_targets, positions = np.split(
        training.model.weights, [5, 10, 11 + classes[-1]]
    )
    assert 1 < len(class_targets) < 5
    # Five symbols: end of text, the most frequent word, two word shapes in frequency order, and a catch-all shape.
    symbols = {
        "": 0,
        "the": 1,
        "cat": 2,
        "cut": 2,
        "cot": 2,
        "dog": 3,
        "dig": 3,
        "zebra": 4,
    }
    for row in actual:
        expected, prev2, prev1 = 0, 0, 0
        for word in [*split_words(texts[row.doc_id].lower()), ""]:
            prediction = np.append(
                (np.append(contexts[prev2], contexts[prev1]) @ positions)[:-1], 1
            )
            odds, class_odds, symbol = (
                np.exp(targets @ prediction),
                np.exp(class_targets @ prediction),
                symbols[word],
            )
            class_probability = class_odds[classes[symbol]] / class_odds.sum()
            probability = (
                class_probability
                * odds[symbol]
                / odds[classes == classes[symbol]].sum()
            )
            shape_total = 1 + sum(
                n + 1 for other, n in counts.items() if symbols[other] == symbol
            )
            expected += math.log10(
                probability * ((counts[word] + 1) / shape_total if symbol > 1 else 1)
            )
            prev2, prev1 = prev1, symbol
        assert row.score == pytest.approx(expected, rel=1e-5)


@pytest.mark.background
def test_embeddings_capture_word_order_for_thousands_of_same_shape_words(spark):
    # Synthetic words with the same shape and frequency, where an "a" word is always followed by a "b" word.
    rng = np.random.default_rng(3)
    training = TrainingSpy(epochs=4)
    pairs = (
        zip(rng.permutation(2500), rng.permutation(2500), strict=True)
        for _ in range(40)
    )
    rows = [
        (doc_id, " ".join(f"xa{a}x xb{b}x" for a, b in doc_pairs))
        for doc_id, doc_pairs in enumerate(pairs)
    ]
    rows += [
        (40, "xoncex"),
        (-1, "xa998x xb998x xa999x xb999x"),
        (-2, "xb998x xb999x xa998x xa999x"),
    ]
    by_id = {
        row.doc_id: row
        for row in score_texts(
            corpus(spark, rows), "doc_id < 0", training=training
        ).collect()
    }
    # The frequent words plus three symbols: end of text, the rare word's shape, and the catch-all shape.
    assert training.model.bounds[-1] == 5000 + 3
    assert by_id[-1].base_score == pytest.approx(by_id[-2].base_score)
    assert by_id[-1].score > by_id[-2].score + 1


@pytest.mark.background
def test_edge_case_rows_and_very_long_texts(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 800_000))]
    actual = score_texts(corpus(spark, rows), "doc_id = 9005").collect()
    assert sorted(row.n_tokens for row in actual) == sorted(
        len(split_words(row[1])) + 1 for row in rows
    )
    assert all(
        row.n_known == (1 if row.held_out else row.n_tokens)
        and -math.inf < row.score < 0
        for row in actual
    )


@pytest.mark.background
def test_empty_training_set_and_empty_table(spark):
    (row,) = score_texts(corpus(spark, [(1, "two words")]), held_out="true").collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score < 0
    assert score_texts(corpus(spark, [])).collect() == []
