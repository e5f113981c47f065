"""Tests for the held-out accuracy and edge-case handling of language identification."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendgauge.errors import IntegrityError
from lendgauge.llm.language_id import (
    MAX_LANGUAGES,
    LanguageFilters,
    identify_languages,
    fit_language_filters,
)
from lendgauge.llm.queries import language_id
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text


@pytest.mark.background
def test_held_out_accuracy(spark, data_dir):
    rows = (
        language_id(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


@pytest.mark.background
def test_supports_more_than_64_languages(spark):
    def generate_sample(lang_index, seed, n_words=60):
        return generate_text(
            seed,
            n_words,
            [chr(0x4E00 + 4 * lang_index + offset) for offset in range(4)],
        )

    filters = fit_language_filters(
        corpus(
            spark,
            [(index, generate_sample(index, 1), f"l{index}") for index in range(70)],
        )
    )
    held_out = [
        (index, generate_sample(index, 2, 400_000 if index == 66 else 20), "wrong")
        for index in range(70)
    ]
    result = identify_languages(corpus(spark, held_out), filters).collect()
    assert [row.lang_pred for row in result] == [f"l{index}" for index in range(70)]


@pytest.mark.background
def test_predictions_and_scores_match_exact_ngram_sets(spark):
    def extract_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        return [
            word[start : start + size]
            for word in padded
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]

    training = {
        lang: generate_text(1, 150, letters)
        for lang, letters in (("x", "abcde"), ("y", "cdefg"), ("z", "efgha"))
    }
    freqs_by_lang = {
        lang: Counter(extract_ngrams(text)) for lang, text in training.items()
    }
    freqs_by_lang = {
        lang: {ngram: n / counts.total() for ngram, n in counts.items()}
        for lang, counts in freqs_by_lang.items()
    }
    ngram_sets = {
        lang: {
            ngram
            for ngram in freqs
            if max(other.get(ngram, 0) for other in freqs_by_lang.values())
            / freqs[ngram]
            <= 4
        }
        for lang, freqs in freqs_by_lang.items()
    }
    filters = fit_language_filters(
        corpus(spark, [(0, text, lang) for lang, text in training.items()])
    )
    texts = [generate_text(seed, 12, "abcdefghi") for seed in range(60)]
    for doc_id, lang_pred, score in identify_languages(
        corpus(spark, list(enumerate(texts))), filters
    ).collect():
        expected = {
            lang: np.mean([ngram in ngrams for ngram in extract_ngrams(texts[doc_id])])
            for lang, ngrams in ngram_sets.items()
        }
        assert score == pytest.approx(expected[lang_pred], abs=1e-6) and expected[
            lang_pred
        ] == max(expected.values())


@pytest.mark.background
def test_raises_on_too_many_languages(spark):
    with pytest.raises(IntegrityError, match=f"over {MAX_LANGUAGES} values"):
        fit_language_filters(
            corpus(
                spark,
                [(index, "word", f"l{index}") for index in range(MAX_LANGUAGES + 1)],
            )
        )


def test_scores_correct_for_false_positives_of_saturated_bloom_filter():
    rng = np.random.default_rng(1)
    saturated, sparse = rng.random((2, 2**21)) < [[0.9], [0.5]]
    slots = (saturated | sparse << 1).astype(np.uint8)[None]
    predictions, scores = LanguageFilters(
        ["crowded", "sparse"], slots, np.array([0.9**3, 0.0])
    ).identify(
        pa.array(
            [generate_text(1, 5000, [chr(code) for code in range(0x4E00, 0x5000)])]
        )
    )
    assert predictions.to_pylist() == ["sparse"] and scores[0] == pytest.approx(
        0.5**3, abs=0.02
    )


@pytest.mark.background
def test_handles_edge_case_rows(spark):
    documents = corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15")])
    result = identify_languages(documents, fit_language_filters(documents)).collect()
    assert [
        row.doc_id for row in result if (row.lang_pred, row.score) == ("und", 0)
    ] == [9001, 9002, 9003, None, 1]
    assert [row.lang_pred for row in result if row.doc_id in (9004, 9005)] == [
        "en",
        "en",
        "en",
        "de",
    ]


@pytest.mark.background
def test_breaks_ties_alphabetically(spark):
    documents = corpus(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert {
        row.lang_pred
        for row in identify_languages(
            documents, fit_language_filters(documents)
        ).collect()
    } == {"aa"}


@pytest.mark.background
def test_handles_empty_input(spark):
    empty_filters = fit_language_filters(corpus(spark, []))
    assert identify_languages(corpus(spark, []), empty_filters).collect() == []
    assert identify_languages(
        corpus(spark, [(1, "words")]), empty_filters
    ).collect() == [(1, "und", 0.0)]
