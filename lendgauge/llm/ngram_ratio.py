"""Score texts by their likelihood ratio under hashed bag-of-n-grams models of the target and raw corpora.

The features are unigrams, bigrams and stems. A stem is the first few characters of a word, which lets rare word forms
share statistics with common ones. The target model is a mixture per word or stem: the target either uses it at the
observed rate or avoids it entirely, as high-quality text avoids insults. Documents labelled bad provide the evidence
for which is more likely.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import Ragged, SpanHasher, splitmix64
from lendgauge.llm.texts import (
    release_memory,
    small_batches,
    split_words,
    slice_text_batches,
)
from lendgauge.operators.frames import with_columns, aggregate_by

# Words and stems use many buckets so a single informative one stands out; bigrams use few to avoid sparse counts.
WORD_BITS = 20
PAIR_BITS = 14
STEM_LENGTHS = (4, 5, 6, 7)
SLICE_BYTES = 2**19

# Additive smoothing for both models, in units of target counts, so rare buckets have little effect on the score.
_SMOOTHING = 10
# Prior log odds that the target avoids a word.
_AVOIDANCE_LOG_ODDS = -5
# Hash collisions and label noise put avoided words in good documents at about the noise rate, never at the threshold.
_NOISE_RATE = 0.02
_USAGE_RATE_THRESHOLD = 0.1
_MIN_RATIO = 1e-9

_NUM_WORD_BUCKETS = 2**WORD_BITS
_NUM_BUCKETS = _NUM_WORD_BUCKETS + 2**PAIR_BITS
_REPEATED_TOKEN_HASH = np.uint64(1)


class NgramCounts(NamedTuple):
    """Occurrence counts in the raw and target corpora, and document frequencies among good and bad documents."""

    raw: np.ndarray
    target: np.ndarray
    good: np.ndarray
    bad: np.ndarray


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = Ragged.from_bytes(words)
    return SpanHasher(word_bytes.values)(word_bytes.starts, word_bytes.lengths)


def _encode_occurrences(vocabulary: pa.Array, tokens: Ragged) -> Iterator[np.ndarray]:
    """Yield the occurrence keys for each n-gram type: text index in the upper 32 bits, bucket in the lower 32.

    All bigrams that repeat a token share one bucket, so repetition is detected regardless of the word.
    """
    text_bits = tokens.owners().view(np.uint64) << 32
    word_hashes = _hash_words(vocabulary)[tokens.values]
    yield text_bits | word_hashes >> 64 - WORD_BITS

    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[tokens.starts[tokens.lengths > 0]] = 0
    bigram_hashes = splitmix64(
        np.where(
            prev_hashes == word_hashes,
            _REPEATED_TOKEN_HASH,
            3 * prev_hashes + word_hashes,
        )
    )
    yield text_bits | _NUM_WORD_BUCKETS + (bigram_hashes >> 64 - PAIR_BITS)

    lowercased = pc.utf8_lower(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()[tokens.values]
    for length in STEM_LENGTHS:
        stem_buckets = (
            splitmix64(_hash_words(pc.utf8_slice_codeunits(lowercased, 0, length)))
            >> 64 - WORD_BITS
        )
        yield (text_bits | stem_buckets[tokens.values])[lengths >= length]


def _build_ngram_bags(
    texts: pa.Array, labels: pa.Array
) -> tuple[Ragged, NgramCounts, np.ndarray]:
    """Return each text's distinct buckets, its contribution to their counts, and its token count.

    A token is a run of alphanumeric characters or a run of other characters.
    """
    words = split_words(texts)
    vocabulary, tokens = words.respell(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", r" \0 ")
    )
    keys, counts = np.unique(
        np.concatenate([*_encode_occurrences(vocabulary, tokens)]).view(np.int64),
        return_counts=True,
    )
    buckets = Ragged(
        keys & 2**32 - 1, np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )
    is_good, is_bad = (
        np.repeat(mask.fill_null(False), buckets.lengths)
        for mask in (labels, pc.invert(labels))
    )
    return (
        buckets,
        NgramCounts(counts, counts * is_good, is_good, is_bad),
        tokens.lengths,
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = NgramCounts(*np.zeros((len(NgramCounts._fields), _NUM_BUCKETS), np.int64))
    for batch in slice_text_batches(batches, SLICE_BYTES):
        buckets, text_counts, _ = _build_ngram_bags(batch["text"], batch["good"])
        for total, increments in zip(totals, text_counts, strict=True):
            np.add.at(total, buckets.values, increments.astype(np.int64, copy=False))
    yield pa.record_batch(
        {"bucket": np.arange(_NUM_BUCKETS), **totals._asdict()}
    ).filter(totals.raw > 0)
    release_memory()


class NgramRatio(NamedTuple):
    """Corpus counts, with one `NgramCounts` row per bucket. They take a fixed 17 MB regardless of corpus size."""

    counts: np.ndarray
    target_share: float
    good_share: float
    bad_evidence: float
    total_masses: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Self:
        """Build the model from bucket counts, deriving the corpus-level statistics."""
        totals = NgramCounts(*counts.sum(0, np.float64).tolist())
        shares = totals.target / max(totals.raw, 1), totals.good / max(
            totals.good + totals.bad, 1
        )
        model = cls(
            counts,
            *shares,
            np.log((totals.good + totals.bad + 1) / (totals.bad + 1)),
            np.zeros(2),
        )
        chunks = np.array_split(np.arange(_NUM_BUCKETS), 64)
        masses = (
            model._masses(chunk, NgramCounts(*counts[chunk].T)).sum(1, np.float64)
            for chunk in chunks
        )
        return model._replace(total_masses=sum(masses))

    def _masses(self, buckets: np.ndarray, counts: NgramCounts) -> np.ndarray:
        """Return the unnormalised probability mass of each bucket under the target and raw models."""
        masses = np.stack([counts.target, counts.raw * self.target_share]) + _SMOOTHING
        is_underrepresented = counts.good < _USAGE_RATE_THRESHOLD * self.good_share * (
            counts.good + counts.bad
        )
        candidates = np.flatnonzero(is_underrepresented & (buckets < _NUM_WORD_BUCKETS))
        evidence = counts.bad[candidates] * self.bad_evidence + counts.good[
            candidates
        ] * np.log(_NOISE_RATE)
        usage_prob = np.exp(-np.logaddexp(0, _AVOIDANCE_LOG_ODDS + evidence))
        masses[0, candidates] = np.maximum(
            usage_prob * masses[0, candidates], _MIN_RATIO * masses[1, candidates]
        )
        return masses

    def per_token(self, texts: pa.Array, labels: pa.Array) -> pa.Array:
        """Return the leave-one-out log ratio per token for texts in the fitted corpus, or null if a text has no tokens."""
        buckets, text_counts, n_tokens = _build_ngram_bags(texts, labels)
        counts = np.ascontiguousarray(self.counts.take(buckets.values, axis=0).T)
        full_masses = self._masses(buckets.values, NgramCounts(*counts))
        loo_masses = self._masses(
            buckets.values,
            NgramCounts(*np.maximum(counts - np.array(text_counts, np.float32), 0)),
        )
        totals = self.total_masses[:, None] + [
            buckets.sums(delta) for delta in loo_masses - full_masses
        ]
        log_ratios = buckets.sums(
            text_counts.raw * np.log(loo_masses[0] / loo_masses[1])
        )
        log_ratios -= buckets.sums(text_counts.raw) * np.log(totals[0] / totals[1])
        return pa.array(log_ratios / np.maximum(n_tokens, 1), mask=n_tokens == 0)


def fit_ngram_ratio(texts: DataFrame) -> NgramRatio:
    """Fit the model on all rows. Each must have a non-null `text` and a `good` label, which is null if unlabelled."""
    schema = ", ".join(f"{name} bigint" for name in ("bucket", *NgramCounts._fields))
    partial_counts_df = texts.select("text", "good").mapInArrow(
        _count_partition, schema
    )
    totals_df = aggregate_by(
        partial_counts_df,
        ["bucket"],
        **{name: f"float(sum({name}))" for name in NgramCounts._fields},
    )
    counts = np.zeros((_NUM_BUCKETS, len(NgramCounts._fields)), np.float32)
    with small_batches(texts.sparkSession):
        for batch in (
            with_columns(totals_df, bucket="int(bucket)").toArrow().to_batches()
        ):
            counts[batch["bucket"].to_numpy()] = np.column_stack(
                [batch[name] for name in NgramCounts._fields]
            )
    release_memory()
    return NgramRatio.of(counts)
