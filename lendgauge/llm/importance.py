"""Select documents that resemble those labelled good, using importance resampling (DSIR; Xie et al. 2023).

Two generative bag-of-hashed-n-grams models are fitted, one to the target text and one to the raw corpus. A document's
importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.corpus import (
    DOCUMENT_KEY,
    SEED,
    TEXT_EXPR,
    VERSION_EXPR,
    seeded_uniform,
    join_document_results,
)
from lendgauge.llm.ngram_ratio import SLICE_BYTES, NgramRatio, fit_ngram_ratio
from lendgauge.llm.texts import map_texts, pin_text_results
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.ordering import cumulative_counts
from lendgauge.session import checkpoint

MAX_LABELS = 500_000

# Weights are normalized to a passage of this many tokens to avoid length bias.
PASSAGE_TOKENS = 128

# Cost of rejecting a good document, relative to keeping a bad one.
_LOSS_RATIO = 10
_BANDS_PER_LOG_UNIT = 32


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return (doc_id, good) for up to `max_labels` randomly sampled ids. An id is good only if all its labels are."""
    doc_labels = checkpoint(
        aggregate_by(
            labels.dropna(subset=["doc_id", "good"]), ["doc_id"], good="every(good)"
        )
    )
    sampled = with_columns(
        doc_labels, draw=f"pmod(xxhash64(doc_id), {max(doc_labels.count(), 1)})"
    ).filter(f"draw < {max_labels}")
    return checkpoint(sampled.orderBy("draw", "doc_id").limit(max_labels).drop("draw"))


def _calibrate_sample_size(weighted: DataFrame) -> int:
    """Count the documents above the weight threshold that best separates good labels from bad ones.

    The threshold lies midway between the nearest labels on either side, and never exceeds a likelihood ratio of 1.
    """
    binned = with_columns(
        weighted, band=f"least(floor({_BANDS_PER_LOG_UNIT} * asinh(log_weight)), 0)"
    )
    gain_expr = f"count_if(NOT good) - {_LOSS_RATIO} * count_if(good)"
    histogram = (
        aggregate_by(binned, ["band"], n="count(*)", gain=gain_expr)
        .toArrow()
        .sort_by("band")
    )
    bands, counts, gains = (column.to_numpy() for column in histogram.columns)
    cutoff_index = np.append(0, gains[bands < 0].cumsum()).argmax()
    if not cutoff_index:
        return int(counts.sum())
    first_good_band = bands[cutoff_index:][gains[cutoff_index:] < 0].min(initial=0)
    return int(counts[2 * bands > bands[cutoff_index - 1] + first_good_band].sum())


def _find_kth_largest(keys: DataFrame, k: int) -> float | None:
    """Return the smallest of the top k keys, avoiding a single-partition sort."""
    ranked = cumulative_counts(select_columns(keys, value="-key"), [], n="count(*)")
    return aggregate_by(ranked.filter(f"n_before < {k}"), key="-max(value)").first().key


def _resample(
    documents: DataFrame,
    labels: DataFrame,
    size: int | None,
    max_labels: int,
    seed: int,
) -> DataFrame:
    texts = select_columns(documents, "doc_id", version=VERSION_EXPR, text=TEXT_EXPR)
    labelled = texts.join(
        F.broadcast(_sample_labels(labels, max_labels)), "doc_id", "left"
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        tuple(fit_ngram_ratio(labelled))
    )

    def compute_log_ratios(text_batch: pa.Array, good: pa.Array) -> list[pa.Array]:
        return [NgramRatio(*broadcast_model.value).per_token(text_batch, good)]

    scored = map_texts(
        labelled, compute_log_ratios, "log_ratio double", SLICE_BYTES, beside=["good"]
    )
    weighted = with_columns(scored, log_weight=f"{PASSAGE_TOKENS} * log_ratio").drop(
        "log_ratio"
    )
    keyed = pin_text_results(
        with_columns(weighted, key=f"log_weight - ln(-ln({seeded_uniform(seed)}))")
    )
    candidates = keyed.filter("key IS NOT NULL")
    threshold = _find_kth_largest(
        candidates, _calibrate_sample_size(candidates) if size is None else size
    )
    return keyed.withColumn(
        "kept", F.coalesce(F.col("key") >= F.lit(threshold), F.lit(False))
    )


def resample_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = SEED,
) -> DataFrame:
    """Return (doc_id, kept, log_weight, key) for every row, marking the `size` highest Gumbel keys as kept.

    `labels` has columns doc_id and good; at most `max_labels` randomly sampled ids are used. The target model is
    fitted to the good documents, and the raw model to the full text of all documents. Weights use leave-one-out
    counts, so labelled rows are scored like unseen ones. If `size` is None, it is calibrated from the labels to
    approximate the number of good documents. With no good labels, the calibrated size covers all documents.

    Null or tokenless texts have no weight and are never kept. Null ids and null labels are treated as unlabelled.
    Duplicate rows share a key, and all ties at the cutoff are kept. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    results = _resample(documents, labels, size, max_labels, seed)
    return results.select("doc_id", "kept", "log_weight", "key")


def select_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows kept by `resample_by_importance`, with all their original columns."""
    rejected = _resample(documents, labels, size, max_labels, seed).filter("NOT kept")
    return join_document_results(
        documents, rejected.select(*DOCUMENT_KEY).distinct(), "anti"
    ).select("row.*")
