"""Text scoring with an open-vocabulary neural language model.

The log-bilinear model predicts *symbols*. Words frequent enough to learn embeddings for get a dedicated symbol, so the
vocabulary grows with the corpus. Any other word is predicted first by its shape (its first and last character), and
then among the words of that shape by its add-one smoothed training count. Probabilities therefore sum to one over all
training words plus one unknown word per shape.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.syntax import is_in
from lendgauge.llm.arrays import (
    Ragged,
    sum_counts_by_key,
    lengths_to_offsets,
    slice_by_size,
)
from lendgauge.llm.corpus import TEXT_EXPR
from lendgauge.llm.log_bilinear import SYMBOL_DTYPE, LogBilinear, TrainingConfig
from lendgauge.llm.texts import (
    Words,
    map_texts,
    pin_text_results,
    split_words,
    slice_text_batches,
)
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.joins import salted_join

# Limits on the number and byte length of words broadcast with their counts. All other counts are looked up by a join.
MAX_BROADCAST_WORDS = 2**19
_MAX_BROADCAST_WORD_BYTES = 48

# The model is broadcast. At the default embedding size a symbol takes 136 bytes: 9 MB by default, 72 MB at the limit.
DEFAULT_SYMBOLS = 2**16
MAX_SYMBOLS = MAX_BROADCAST_WORDS
MAX_SHAPES = 512
MIN_COUNT = 5

DEFAULT_TRAINING = TrainingConfig()

_SLICE_BYTES = 2**22
_SYMBOL_BATCH_SIZE = 2**19
_END_TOKEN = ""
_IS_SHORT_WORD = f"octet_length(token) BETWEEN 1 AND {_MAX_BROADCAST_WORD_BYTES}"


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into lowercase words and append the end token."""
    vocabulary, ids = split_words(texts, lower=True)
    terminated_ids = Ragged(
        np.insert(ids.values, ids.offsets[1:], len(vocabulary)),
        ids.offsets + np.arange(len(ids.offsets)),
    )
    return Words(pa.concat_arrays([vocabulary, pa.array([_END_TOKEN])]), terminated_ids)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        _tokenize(batch["text"]) for batch in slice_text_batches(batches, _SLICE_BYTES)
    )
    return sum_counts_by_key(
        (
            pa.table({"token": tokens.vocabulary, "n": tokens.counts()})
            for tokens in slices
        ),
        ["token"],
    )


class _Lexicon(NamedTuple):
    """The size-limited part of the vocabulary that is broadcast to executors.

    The first `own_symbols` entries of `tokens` have dedicated symbols. The symbols for `shapes` come next, followed by
    one fallback symbol for all other shapes. `masses` holds the sum of add-one smoothed token counts for each symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int
    shapes: pa.Array
    masses: np.ndarray

    def encode(self, texts: pa.Array) -> list:
        """Return each text's partial sums from the lexicon, its symbols, and the tokens whose counts require a join."""
        vocabulary, ids = _tokenize(texts)
        lexicon_indices = (
            pc.index_in(vocabulary, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        counts = np.append(self.counts, 0)[lexicon_indices]
        boundary_chars = pc.utf8_slice_codeunits(
            vocabulary, 0, 1
        ), pc.utf8_slice_codeunits(vocabulary, -1)
        shape_indices = pc.index_in(
            pc.binary_join_element_wise(*boundary_chars, ""), self.shapes
        ).fill_null(len(self.shapes))
        vocabulary_symbols = np.where(
            lexicon_indices < self.own_symbols,
            lexicon_indices,
            self.own_symbols + shape_indices.to_numpy(),
        )

        token_symbols = vocabulary_symbols.astype(SYMBOL_DTYPE)[ids.values]
        needs_join = (lexicon_indices == len(self.tokens))[ids.values]
        return [
            ids.lengths,
            ids.sums((counts > 0)[ids.values]),
            ids.sums(np.log10(counts + 1)[ids.values]),
            ids.sums(np.log10(self.masses)[token_symbols]),
            Ragged(token_symbols, ids.offsets).to_bytes(),
            pa.ListArray.from_arrays(
                lengths_to_offsets(ids.sums(needs_join)),
                vocabulary.take(ids.values[needs_join]),
            ),
        ]


_ENCODED_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_masses double, symbols binary, rare array<string>"


def _most_frequent_tokens(counts: DataFrame) -> pa.Table:
    """Collect the end token, then as many whole frequency bins as fit in `MAX_BROADCAST_WORDS`, by descending count."""
    binned_counts = with_columns(
        counts.filter(_IS_SHORT_WORD), band="floor(16 * log2(n))"
    )
    histogram = (
        aggregate_by(binned_counts, ["band"], words="count(*)")
        .toArrow()
        .sort_by([("band", "descending")])
    )
    selected_bins = (
        histogram["band"]
        .filter(histogram["words"].to_numpy().cumsum() <= MAX_BROADCAST_WORDS)
        .to_pylist()
    )
    words = binned_counts.filter(is_in("band", selected_bins)).select("token", "n")
    end_token = aggregate_by(
        counts.filter(counts["token"] == _END_TOKEN),
        token=f"'{_END_TOKEN}'",
        n="coalesce(sum(n), 0)",
    )
    top_tokens = with_columns(
        words.union(end_token), is_word=f"token != '{_END_TOKEN}'"
    ).toArrow()
    return top_tokens.sort_by(
        [("is_word", "ascending"), ("n", "descending"), ("token", "ascending")]
    )


def _remaining_words(counts: DataFrame, symbol_tokens: pa.Table) -> DataFrame:
    """Return the words not in `symbol_tokens`, a prefix of `_most_frequent_tokens` whose last row gives the cutoff."""
    words = counts.filter(counts["token"] != _END_TOKEN)
    (cutoff,) = symbol_tokens[-1:].to_pylist()
    if cutoff["token"] == _END_TOKEN:
        return words
    is_after_cutoff = (words["n"] < cutoff["n"]) | (
        (words["n"] == cutoff["n"]) & (words["token"] > cutoff["token"])
    )
    return words.filter(is_after_cutoff | ~F.expr(_IS_SHORT_WORD))


def _build_lexicon(
    counts: DataFrame, total_mass: int, max_symbols: int, min_count: int
) -> _Lexicon:
    top_tokens = _most_frequent_tokens(counts)
    num_frequent = np.count_nonzero(top_tokens["n"].to_numpy()[1:] >= min_count)
    symbol_tokens = top_tokens[
        : min(1 + num_frequent, max(max_symbols // 2, max_symbols - MAX_SHAPES))
    ]
    remaining_words = with_columns(
        _remaining_words(counts, symbol_tokens),
        shape="concat(left(token, 1), right(token, 1))",
    )
    shape_masses = aggregate_by(remaining_words, ["shape"], mass="sum(n + 1) + 1")
    top_shapes = (
        shape_masses.orderBy(shape_masses["mass"].desc(), "shape")
        .limit(max_symbols - len(symbol_tokens) - 1)
        .toArrow()
    )

    symbol_masses = np.concatenate(
        [symbol_tokens["n"].to_numpy() + 1, top_shapes["mass"].to_numpy()]
    )
    fallback_mass = max(total_mass + len(top_shapes) - symbol_masses.sum(), 1)
    tokens, shapes = (
        column.combine_chunks().cast(pa.string())
        for column in (top_tokens["token"], top_shapes["shape"])
    )
    return _Lexicon(
        tokens,
        top_tokens["n"].to_numpy(),
        len(symbol_tokens),
        shapes,
        np.append(symbol_masses, fallback_mass),
    )


def _score_symbols(encoded: DataFrame, model: LogBilinear) -> DataFrame:
    """Replace the `symbols` column with `symbol_score`, the log10 probability of the sequence."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (model.weights, model.bounds)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LogBilinear(*broadcast_model.value)
        for batch in batches:
            for chunk in slice_by_size(
                batch["n_tokens"].to_numpy(), _SYMBOL_BATCH_SIZE
            ):
                sequences = Ragged.from_bytes(batch["symbols"][chunk], SYMBOL_DTYPE)
                scores = sequences.sums(
                    scorer.log_probabilities(sequences.values)
                ) / math.log(10)
                yield batch[chunk].drop_columns("symbols").append_column(
                    "symbol_score", pa.array(scores)
                )

    return encoded.mapInArrow(
        score_partition,
        with_columns(encoded.drop("symbols"), symbol_score="double(NULL)").schema,
    )


def _add_rare_counts(
    scored: DataFrame, encoded: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add non-broadcast tokens to the partial sums. The join is salted because a long token may be very frequent."""
    rare_counts = salted_join(
        select_columns(encoded, "row_id", token="explode(rare)"),
        counts,
        ["token"],
        ["row_id"],
    )
    rare_sums = aggregate_by(
        rare_counts, ["row_id"], rare_known="count(*)", rare_logs="sum(log10(n + 1))"
    )
    return with_columns(
        scored.join(rare_sums, "row_id", "left"),
        n_known="n_known + coalesce(rare_known, 0)",
        log_counts="log_counts + coalesce(rare_logs, 0)",
    )


def score_texts(
    documents: DataFrame,
    held_out: str = "false",
    symbols: int = DEFAULT_SYMBOLS,
    training: TrainingConfig = DEFAULT_TRAINING,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train on all rows where the SQL predicate `held_out` is not true, then score the full text of every row.

    Tokens are the words, with A to Z lowercased, plus one end token; null text has only the end token. The result has
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under the
    add-one smoothed unigram model) and score (under the neural model). With no training rows, every token is unknown
    and base_score is 0. Duplicate rows and rows with null ids are all counted and returned. Words with equal counts are
    ranked lexicographically. Other columns are ignored, and empty input returns an empty DataFrame.

    Words that occur at least `min_count` times get dedicated embeddings, most frequent first, subject to the model's
    vocabulary size limit, `symbols`.
    """
    if not 2 <= symbols <= MAX_SYMBOLS:
        raise ValueError(f"symbols must be 2 to {MAX_SYMBOLS}.")
    texts = select_columns(
        documents, "doc_id", held_out=f"({held_out}) IS TRUE", text=TEXT_EXPR
    )
    partial_counts = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_tokens, "token string, n bigint")
    )
    counts = pin_text_results(aggregate_by(partial_counts, ["token"], n="sum(n)"))
    train_tokens, vocabulary_size = aggregate_by(
        counts, tokens="coalesce(sum(n), 0)", distinct="count(*)"
    ).first()
    total_mass = train_tokens + vocabulary_size + 1

    lexicon = _build_lexicon(counts, total_mass, symbols, min_count)
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(tuple(lexicon))
    encoded = map_texts(
        texts,
        lambda chunk: _Lexicon(*broadcast_lexicon.value).encode(chunk),
        _ENCODED_SCHEMA,
        _SLICE_BYTES,
    )
    encoded = pin_text_results(
        with_columns(encoded, row_id="monotonically_increasing_id()")
    )

    model = training.fit(
        encoded.filter("NOT held_out"),
        train_tokens,
        lexicon.masses / lexicon.masses.sum(),
    )
    return select_columns(
        _add_rare_counts(_score_symbols(encoded.drop("rare"), model), encoded, counts),
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens=f"{train_tokens}L",
        base_score=f"log_counts - n_tokens * log10({total_mass}L)",
        score="symbol_score + log_counts - log_masses",
    )
