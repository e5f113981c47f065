"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its n-grams, and all filters share their hash functions. A slot stores one bit per
language, so the AND of an n-gram's slots is a bitmask of the languages that may contain it. A text's hits are counted
per language and corrected for that filter's false positive rate; the language with the highest count is predicted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.errors import IntegrityError
from lendgauge.llm.arrays import Ragged, SpanHasher, sum_counts_by_key
from lendgauge.llm.corpus import TEXT_EXPR
from lendgauge.llm.texts import (
    Words,
    to_code_points,
    map_texts,
    split_words,
    slice_text_batches,
)
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    aggregate_by,
    create_small_df,
)
from lendgauge.session import checkpoint

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)

# With these bounds the filters take 2 MB per eight languages, and never more than 64 MB.
MAX_LANGUAGES = 256
_SLOT_BITS = 21
_NUM_SLOTS = 2**_SLOT_BITS
_NUM_PROBES = 3


def _extract_letter_runs(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.respell(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " ")
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[Ragged]:
    """Yield every word's n-gram hashes for each n-gram size. Words are padded with spaces to mark their boundaries."""
    code_points = to_code_points(pc.binary_join_element_wise("", vocabulary, "", " "))
    hasher = SpanHasher(code_points.values)
    for size in NGRAM_SIZES:
        starts = code_points.windows(size)
        yield Ragged(hasher(starts.values, size), starts.offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts(language_batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for chunk in slice_text_batches([language_batch]):
            words = _extract_letter_runs(chunk["text"])
            for ngrams in _hash_ngrams(words.vocabulary):
                yield pa.table(
                    {
                        "gram": ngrams.values.view(np.int64),
                        "n": words.counts().repeat(ngrams.lengths),
                    }
                )

    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for counts in sum_counts_by_key(
                iter_partial_counts(batch.filter(pc.equal(batch["lang"], language))),
                ["gram"],
            ):
                yield counts.append_column("lang", pa.repeat(language, len(counts)))


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters, one per language. Bit `i % 8` of `slots[i // 8, s]` is slot s of language i's filter."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        words = _extract_letter_runs(texts)
        ngram_counts = np.zeros(len(words.vocabulary), np.int32)
        word_hits = np.zeros((len(self.languages), len(ngram_counts)), np.int32)
        for ngrams in _hash_ngrams(words.vocabulary):
            ngram_counts += ngrams.lengths
            masks = np.uint8(0xFF)
            for probe in range(_NUM_PROBES):
                masks = masks & self.slots.take(
                    ngrams.values.view(np.int64) >> _SLOT_BITS * probe & _NUM_SLOTS - 1,
                    axis=1,
                )
            for index, popcounts in enumerate(word_hits):
                popcounts += ngrams.sums(masks[index // 8] & (1 << index % 8) != 0)

        total_ngrams, *text_hits = (
            words.ids.sums(per_word[words.ids.values])
            for per_word in (ngram_counts, *word_hits)
        )
        fp_rates = self.false_positive_rates[:, None]
        return (np.array(text_hits) / np.maximum(total_ngrams, 1) - fp_rates) / (
            1 - fp_rates
        )

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and the fraction of its n-grams found in that language."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        scores = self._shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.if_else(
            has_letter, pa.array(self.languages).take(scores.argmax(0)), UNDETERMINED
        )
        return predictions, np.where(has_letter, scores.max(0).clip(0, 1), 0.0)


def _build_filters(ngrams: DataFrame, languages: list[str]) -> LanguageFilters:
    """Build the Bloom filters from (gram, language) rows. Only the aggregated bitmasks are collected to the driver."""
    probe_exprs = ", ".join(
        f"int(shiftright(gram, {_SLOT_BITS * probe}) & {_NUM_SLOTS - 1})"
        for probe in range(_NUM_PROBES)
    )
    bits = select_columns(
        ngrams,
        "language",
        word="tinyint(language DIV 64)",
        slot=f"explode(array({probe_exprs}))",
    )
    slot_masks = aggregate_by(
        bits, ["slot", "word"], mask="bit_or(shiftleft(1L, language % 64))"
    ).toArrow()
    bitmap = np.zeros((_NUM_SLOTS, -(-len(languages) // 64)), "<i8")
    bitmap[slot_masks["slot"].to_numpy(), slot_masks["word"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    slots = np.ascontiguousarray(bitmap.view(np.uint8).T[: -(-len(languages) // 8)])
    set_bit_counts = [
        np.count_nonzero(slots[index // 8] & (1 << index % 8))
        for index in range(len(languages))
    ]
    return LanguageFilters(
        languages, slots, (np.array(set_bit_counts) / (_NUM_SLOTS + 1)) ** _NUM_PROBES
    )


def fit_language_filters(
    labelled_documents: DataFrame,
    min_frequency: float = 2e-6,
    max_frequency_ratio: float = 4.0,
) -> LanguageFilters:
    """Fit one Bloom filter per language from the n-gram counts of all texts with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_frequency`, which bounds the
    filter's load. It is excluded if it is over `max_frequency_ratio` times as frequent in another language, which
    filters out quotations and mislabelled texts.
    """
    texts = select_columns(
        labelled_documents.filter("lang IS NOT NULL"),
        lang="string(lang)",
        text=TEXT_EXPR,
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "gram bigint, n bigint, lang string"
    )
    counts = checkpoint(aggregate_by(partial_counts, ["lang", "gram"], n="sum(n)"))
    totals = sorted(
        aggregate_by(counts, ["lang"], total="sum(n)").take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise IntegrityError(f"The column lang has over {MAX_LANGUAGES} values.")

    language_rows = ((index, *row) for index, row in enumerate(totals))
    languages = create_small_df(
        labelled_documents.sparkSession,
        language_rows,
        "language int, lang string, total bigint",
    )
    frequent_ngrams = with_columns(
        counts.join(F.broadcast(languages), "lang"), share="n / total"
    ).filter(F.col("share") >= min_frequency)
    frequency_ratios = with_columns(
        frequent_ngrams, lead="max(share) OVER (PARTITION BY gram) / share"
    )
    return _build_filters(
        frequency_ratios.filter(F.col("lead") <= max_frequency_ratio),
        [row.lang for row in totals],
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row, based only on that row's full text.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the language, corrected for false positives.
    Text that is null or has no letters gets 'und' with score 0, as does all text if no language was fitted. Ties are
    broken by language name. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(tuple(filters))
    return map_texts(
        select_columns(documents, "doc_id", text=TEXT_EXPR),
        lambda texts: LanguageFilters(*broadcast_filters.value).identify(texts),
        "lang_pred string, score double",
    )
