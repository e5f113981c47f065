"""Top-k inner product search between two batches of integer vectors, using columnar branch-and-bound.

Vectors are stored vertically, one row per dimension (de Vries et al. 2002). Scores are accumulated one block of
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the two vectors'
residual norms, so a candidate that cannot exceed its query's k-th best score is pruned and not scanned further.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

BLOCK_DIMENSIONS = 8

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
# The first blocks prune very few pairs. Once at most this fraction remains, pairs are compacted after every block.
_SPARSE_PRUNING_THRESHOLD = 0.9
_SENTINEL_SCORE = np.iinfo(np.int64).min + 1


class _Vertical(NamedTuple):
    """Vectors stored as columns. `blocks[b]` is dimension block b, and `rests[b]` holds the residual norms after it."""

    ids: np.ndarray
    blocks: np.ndarray
    rests: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, dtype: type) -> Self:
        """Convert a matrix with one vector per row to the vertical layout."""
        blocks = np.ascontiguousarray(vectors.T, dtype).reshape(
            -1, BLOCK_DIMENSIONS, len(ids)
        )
        squared_residual_norms = (
            np.square(blocks[:0:-1], dtype=np.float64).sum(1).cumsum(0)[::-1]
        )
        return cls(
            ids,
            blocks,
            np.vstack([np.sqrt(squared_residual_norms), np.zeros(len(ids))]),
        )

    def part(self, start: int, size: int) -> "_Vertical":
        """Return a view of up to `size` consecutive vectors, beginning at `start`."""
        return _Vertical(*(array[..., start : start + size] for array in self))


def _prune_candidates(
    queries: _Vertical, candidates: _Vertical, thresholds: np.ndarray, stats: Counter
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and scores of pairs that score above their query's threshold."""
    scores = np.zeros((len(queries.ids), len(candidates.ids)), queries.blocks.dtype)
    remaining_blocks = iter(range(len(queries.blocks)))
    for block in remaining_blocks:
        stats["products"] += BLOCK_DIMENSIONS * scores.size
        scores += queries.blocks[block].T @ candidates.blocks[block]
        active = (
            scores + np.outer(queries.rests[block], candidates.rests[block])
            > thresholds[:, None]
        )
        if np.count_nonzero(active) <= _SPARSE_PRUNING_THRESHOLD * active.size:
            break

    query_idx, candidate_idx = np.nonzero(active)
    scores = scores[query_idx, candidate_idx]
    for block in remaining_blocks:
        stats["products"] += BLOCK_DIMENSIONS * scores.size
        for query_values, candidate_values in zip(
            queries.blocks[block], candidates.blocks[block], strict=True
        ):
            scores += query_values[query_idx] * candidate_values[candidate_idx]
        active = np.flatnonzero(
            scores
            + queries.rests[block][query_idx] * candidates.rests[block][candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx, scores.astype(np.int64)


def _search_top_k(
    queries: _Vertical, candidates: _Vertical, k: int, tolerance: float, stats: Counter
) -> tuple[np.ndarray, ...]:
    """Find each query's top k candidates. They are sorted by id, so later ones must exceed the k-th best score."""
    num_queries = len(queries.ids)
    best_scores, best_ids = np.full((2, num_queries, k), _SENTINEL_SCORE)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches to raise the pruning thresholds early.
        batch = candidates.part(start, min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE))
        start += len(batch.ids)
        query_idx, candidate_idx, scores = _prune_candidates(
            queries, batch, best_scores[:, -1] - tolerance, stats
        )
        not_self = batch.ids[candidate_idx] != queries.ids[query_idx]

        merged_query_idx = np.append(
            np.arange(num_queries).repeat(k), query_idx[not_self]
        )
        scores = np.append(best_scores, scores[not_self])
        ids = np.append(best_ids, batch.ids[candidate_idx[not_self]])
        order = np.lexsort((-scores, merged_query_idx))
        top_k_idx = order[
            np.searchsorted(merged_query_idx[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        best_scores = scores[top_k_idx]
        best_ids = ids[top_k_idx]
    has_result = best_scores != _SENTINEL_SCORE
    return (
        queries.ids.repeat(has_result.sum(1)),
        best_ids[has_result],
        best_scores[has_result],
    )


def top_k_inner_products(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_vectors: np.ndarray,
    k: int,
    stats: Counter | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query id, candidate id, score) arrays for each query's top k candidates, excluding self-matches.

    Ties are broken by lowest id. Both matrices must have one vector per row and the same number of columns, a multiple
    of `BLOCK_DIMENSIONS`. The number of element-wise products computed is recorded in `stats`.
    """
    stats = Counter() if stats is None else stats
    query_squares = np.square(query_vectors, dtype=np.float64)
    candidate_squares = np.square(candidate_vectors, dtype=np.float64)
    score_bound = np.sqrt(query_squares.sum(1).max() * candidate_squares.sum(1).max())
    if score_bound >= 2.0**63:
        raise OverflowError("The vectors are too large for 64-bit inner products.")
    # Doubles represent integers of this size exactly. The tolerance covers rounding error in the bounds once it can reach 1.
    dtype = np.float64 if score_bound < 2.0**52 else np.int64
    tolerance = np.floor(score_bound * candidate_vectors.shape[1] * 2.0**-50)

    dimension_order = np.argsort(-query_squares.sum(0) * candidate_squares.sum(0))
    id_order = np.argsort(candidate_ids)
    candidates = _Vertical.of(
        candidate_ids[id_order], candidate_vectors[id_order][:, dimension_order], dtype
    )
    queries = _Vertical.of(query_ids, query_vectors[:, dimension_order], dtype)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        yield _search_top_k(
            queries.part(start, _QUERY_BATCH_SIZE), candidates, k, tolerance, stats
        )
