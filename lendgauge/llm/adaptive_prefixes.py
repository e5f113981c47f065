"""Adaptive prefix filtering with a per-set prefix length (Wang, Li and Feng 2012, "AdaptJoin").

Tokens follow a global order, rarest first. If two sets share at least `a` tokens, their first l shared tokens are
among the first size - a + l tokens of each. A longer prefix therefore costs more index entries but prunes more pairs
by requiring more matches. Input sets omit tokens unique to one set, which would all sort first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendgauge.llm.arrays import Ragged, concat_ranges, slice_by_size

MAX_MATCHES = 16

# Approximate cost of verifying a pair, in index entries per token of a set.
_VERIFICATION_COST = 0.5
_MAX_BATCH_CELLS = 2**20


@dataclass(frozen=True)
class PrefixFilter:
    """Finds pairs of sets with a Jaccard similarity of at least `percent` percent."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")

    def choose(self, sizes: np.ndarray, frequencies: Ragged) -> dict[str, np.ndarray]:
        """Choose each set's required `matches`, probe `prefix` length and `indexed` prefix length.

        With l matches, a prefix whose tokens have e entries in other sets yields at most e / l candidates; l minimises
        the combined probe and verification cost. Only the smaller set of a pair is looked up in the index, and its
        higher minimum overlap allows a shorter indexed prefix.
        """
        min_overlap = -(-self.percent * sizes // 100)
        min_index_overlap = -(-2 * self.percent * sizes // (100 + self.percent))
        max_unmatched = frequencies.lengths - min_overlap
        match_options = np.minimum(np.arange(1, MAX_MATCHES + 1), min_overlap[:, None])
        cumulative_entries = np.append(
            0, np.cumsum(frequencies.values - 1, dtype=np.float64)
        )
        starts = frequencies.starts[:, None]
        entries = (
            cumulative_entries[
                starts + np.maximum(max_unmatched[:, None] + match_options, 0)
            ]
            - cumulative_entries[starts]
        )
        matches = (
            entries * (1 + _VERIFICATION_COST * sizes[:, None] / match_options)
        ).argmin(1) + 1
        return {
            "matches": matches,
            "prefix": np.where(max_unmatched >= 0, max_unmatched + matches, 0),
            "indexed": np.where(
                frequencies.lengths >= min_index_overlap,
                frequencies.lengths - min_index_overlap + matches,
                0,
            ),
        }

    def candidates(self, sets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs that meet either set's required prefix matches. Expects a few hundred sets, sorted by size."""
        tokens = Ragged.from_lists(sets["shingles"])
        num_sets = len(sets)

        def build_postings(prefix_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prefix_tokens = tokens.values[concat_ranges(tokens.starts, prefix_lengths)]
            order = np.argsort(prefix_tokens, kind="stable")
            return (
                prefix_tokens[order],
                np.arange(num_sets).repeat(prefix_lengths)[order],
            )

        (index_tokens, index_rows), (probe_tokens, probe_rows) = (
            build_postings(sets[name].to_numpy()) for name in ("indexed", "prefix")
        )
        starts = np.searchsorted(index_tokens, probe_tokens)
        hits = np.searchsorted(index_tokens, probe_tokens, "right") - starts
        prefix_overlap = np.zeros(num_sets * num_sets, np.int64)
        for chunk in slice_by_size(hits, _MAX_BATCH_CELLS):
            np.add.at(
                prefix_overlap,
                index_rows[concat_ranges(starts[chunk], hits[chunk])] * num_sets
                + probe_rows[chunk].repeat(hits[chunk]),
                1,
            )

        pairs = np.flatnonzero(prefix_overlap)
        left, right = np.divmod(pairs, num_sets)
        matches = sets["matches"].to_numpy()
        sizes = sets["size"].to_numpy()
        is_candidate = (left < right) & (
            prefix_overlap[pairs] >= np.minimum(matches[left], matches[right])
        )
        is_candidate &= self._reached(
            np.minimum(tokens.lengths[left], tokens.lengths[right]),
            sizes[left] + sizes[right],
        )
        return left[is_candidate], right[is_candidate]

    def verify(
        self, sets: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the similarity threshold, by intersecting bitmaps of the full sets."""
        tokens = Ragged.from_lists(sets["shingles"])
        sizes = sets["size"].to_numpy()
        unique_tokens, bit_indices = np.unique(tokens.values, return_inverse=True)
        bitmaps = np.zeros((len(sets), len(unique_tokens) // 64 + 1), np.uint64)
        np.add.at(
            bitmaps,
            (tokens.owners(), bit_indices // 64),
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        overlap = np.zeros(len(left), np.int64)
        for chunk in slice_by_size(
            np.full(len(left), bitmaps.shape[1]), _MAX_BATCH_CELLS
        ):
            overlap[chunk] = np.bitwise_count(
                bitmaps[left[chunk]] & bitmaps[right[chunk]]
            ).sum(1)
        return self._reached(overlap, sizes[left] + sizes[right])

    def _reached(self, overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (combined_sizes - overlap)
