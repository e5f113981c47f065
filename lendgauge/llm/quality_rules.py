"""Quality filtering by robust multivariate outlier detection within each language and source."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of
from lendgauge.llm.arrays import Ragged, run_offsets
from lendgauge.llm.corpus import TEXT_EXPR, VERSION_EXPR
from lendgauge.llm.robust_covariance import RobustCovariance
from lendgauge.llm.texts import map_texts, pin_text_results, split_words
from lendgauge.operators.frames import with_columns, select_columns
from lendgauge.session import checkpoint

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?"
STATISTIC_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_marks", "n_capitals", "n_distinct_words"),
)

# Features for outlier detection. Each varies across typical texts, so its variance can be estimated.
# Rates are square-root transformed to stabilise their variance.
FEATURE_EXPRS = (
    "ln(word_chars / n_words)",
    "sqrt((n_symbols + n_marks) / n_words)",
    "sqrt(n_capitals / n_words)",
    "log1p(n_distinct_words) / log1p(n_words)",
)

# Peer group keys, from coarsest to finest.
_PEER_GROUP_KEYS = [
    f"to_json(array({key_parts}))"
    for key_parts in ("'corpus'", "'language', lang", "'source', lang, source")
]


def _factorize(keys: pa.Array | np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integers in order of first appearance."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = lines.value_parent_indices().filter(is_non_blank).to_numpy()
    distinct_keys = np.unique(
        _factorize(lines.flatten().filter(is_non_blank)) * len(texts) + text_indices
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = words.windows(3).values
    word_ids = words.values
    n_words = len(words.values)
    bigram_ids = _factorize(
        (words.owners()[starts] * n_words + word_ids[starts]) * n_words
        + word_ids[starts + 1]
    )
    # A trigram can only repeat if its leading bigram does, which prunes most candidates.
    is_candidate = np.bincount(bigram_ids)[bigram_ids] > 1
    trigram_ids = _factorize(
        bigram_ids[is_candidate] * n_words + word_ids[starts[is_candidate] + 2]
    )
    repeated_starts = starts[is_candidate][np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(n_words, bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return words.sums(is_repeated)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    vocabulary, words = split_words(texts)
    word_bytes = Ragged.from_bytes(vocabulary)
    n_chars, n_symbols, n_marks, n_capitals = (
        words.sums(per_word[words.values])
        for per_word in (
            pc.utf8_length(vocabulary).to_numpy(),
            *(
                word_bytes.sums(np.isin(word_bytes.values, list(charset), kind="sort"))
                for charset in (SYMBOLS, PUNCTUATION)
            ),
            word_bytes.sums(
                (word_bytes.values >= ord("A")) & (word_bytes.values <= ord("Z"))
            ),
        )
    )
    word_text_keys = np.sort(words.values * len(texts) + words.owners())
    n_distinct_words = np.bincount(
        word_text_keys[run_offsets(word_text_keys)[:-1]] % len(texts),
        minlength=len(texts),
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    base_stats = [
        words.lengths,
        n_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
    ]
    return [*base_stats, n_marks, n_capitals, n_distinct_words]


def _fit_peer_estimates(
    points: DataFrame, estimator: RobustCovariance, shrinkage_midpoint: int
) -> DataFrame:
    """Fit an estimate per (language, source), with hierarchical shrinkage towards the language and corpus estimates."""
    peer_points = with_columns(
        points,
        point_id="xxhash64(lang, source, version)",
        group=f"explode({array_of(_PEER_GROUP_KEYS)})",
    )
    estimates = raw_estimates = estimator.fit(
        peer_points.select("group", "point_id", "x")
    )
    sources = checkpoint(points.select("lang", "source").distinct())
    for parent_key, group_key in pairwise(_PEER_GROUP_KEYS):
        hierarchy = select_columns(
            sources, group=group_key, parent=parent_key
        ).distinct()
        estimates = estimator.shrink(
            raw_estimates.join(hierarchy, "group"), estimates, shrinkage_midpoint
        )
    return estimates


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_tail_probability: float = 0.05,
    shrinkage_midpoint: int = 30,
) -> DataFrame:
    """Return doc_id, the full-text `STATISTIC_COLUMNS`, base_failed, kept, peer_group and distance for every row.

    A text fails the base rules if it has too few words or too many words in repeated trigrams; null text has no words.
    The remaining texts are deduplicated and used to fit a minimum covariance determinant estimate of `FEATURE_EXPRS`
    per language and source. Each estimate is shrunk towards its parent group's, with equal weights at a group size of
    `shrinkage_midpoint`. Text statistics are heavy-tailed, so the Mahalanobis distance threshold comes from Chebyshev's
    inequality: under any distribution, the probability of exceeding it is at most `max_tail_probability`.

    A null language or source is treated as a regular value. Null ids and duplicate rows are preserved, and rows with
    equal statistics in a group get the same result. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_columns(
        documents,
        "doc_id",
        lang="string(lang)",
        source="string(source)",
        version=VERSION_EXPR,
        text=TEXT_EXPR,
    )
    stats = pin_text_results(
        map_texts(
            texts,
            _compute_statistics,
            ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS),
        )
    )
    failed_expr = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    features = with_columns(
        stats,
        base_failed=failed_expr,
        x=f"if({failed_expr}, NULL, {array_of(FEATURE_EXPRS)})",
        group=_PEER_GROUP_KEYS[-1],
    )

    points = checkpoint(
        features.filter("NOT base_failed")
        .select("lang", "source", "version", "x")
        .distinct()
    )
    estimator = RobustCovariance(len(FEATURE_EXPRS))
    scored = estimator.distances(
        features, _fit_peer_estimates(points, estimator, shrinkage_midpoint)
    )
    kept_expr = f"NOT base_failed AND distance <= sqrt({len(FEATURE_EXPRS) / max_tail_probability}D)"
    return select_columns(
        scored,
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        kept=kept_expr,
        peer_group="group",
        distance="distance",
    )
