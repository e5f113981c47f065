"""Banded bit-parallel edit distance (Myers 1999; Hyyrö 2003), vectorized over pairs of strings.

One machine word per pair stores the vertical deltas of a column of the distance matrix, restricted to diagonals
within `band` of the main diagonal. Distances never decrease along a diagonal, so a pair is pruned as soon as the
diagonal ending in the last cell exceeds the pair's maximum distance.
"""

import numpy as np

from lendgauge.llm.arrays import Ragged

MAX_BAND_WIDTH = 31

_MAX_BATCH_CELLS = 2**19
_PADDING_CHAR = 2**32 - 1


def _gather_characters(
    strings: Ragged, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a character matrix of shape (positions, rows), padded where a position is out of bounds."""
    indices = strings.offsets[rows] + positions[:, None]
    in_bounds = (positions[:, None] >= 0) & (indices < strings.offsets[rows + 1])
    return np.where(
        in_bounds, strings.values.take(indices, mode="clip"), np.uint32(_PADDING_CHAR)
    )


def _build_match_masks(
    strings: Ragged, longer: np.ndarray, shorter: np.ndarray, columns: range, band: int
) -> np.ndarray:
    """Build a bitmask per column and pair, marking the cells in the band where the two strings' characters match."""
    mask_dtype = np.min_scalar_type(2 ** (2 * band + 1))
    longer_chars = _gather_characters(
        strings, longer, np.arange(columns.start - band, columns.stop + band)
    )
    shorter_chars = _gather_characters(
        strings, shorter, np.arange(columns.start, columns.stop)
    )
    masks = np.zeros(shorter_chars.shape, mask_dtype)
    for bit in range(2 * band + 1):
        masks |= (longer_chars[bit : bit + len(columns)] == shorter_chars).astype(
            mask_dtype
        ) << bit
    return masks


def within_edit_distance(
    strings: Ragged, left: np.ndarray, right: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return whether the Levenshtein distance of each pair of rows is at most its entry in `max_distances`."""
    lengths = strings.lengths
    swap = lengths[left] < lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    length_diffs = lengths[longer] - lengths[shorter]
    distances = length_diffs.copy()

    band = int(max_distances.max(initial=0))
    vertical_neg = np.full(
        len(left), 2**band - 1, np.min_scalar_type(2 ** (2 * band + 1))
    )
    vertical_pos = ~vertical_neg
    pairs = np.arange(len(left))
    columns = range(0)
    while (
        is_active := (distances[pairs] <= max_distances[pairs])
        & (lengths[shorter[pairs]] > columns.stop)
    ).any():
        pairs = pairs[is_active]
        vertical_pos = vertical_pos[is_active]
        vertical_neg = vertical_neg[is_active]
        shorter_lengths = lengths[shorter[pairs]]
        stride = min(max(_MAX_BATCH_CELLS // len(pairs), 8), columns.stop + 32)
        columns = range(
            columns.stop, min(columns.stop + stride, int(shorter_lengths.max()))
        )

        masks = _build_match_masks(
            strings, longer[pairs], shorter[pairs], columns, band
        )
        for mask in masks:
            # Update the match mask in place to mark cells equal to their upper-left neighbour (zero diagonal delta).
            mask |= (
                ((mask & vertical_pos) + vertical_pos) ^ vertical_pos
            ) | vertical_neg
            horizontal_pos = vertical_neg | ~(mask | vertical_pos)
            horizontal_neg = mask & vertical_pos
            shifted = mask >> 1
            vertical_pos = horizontal_neg | ~(shifted | horizontal_pos)
            vertical_neg = shifted & horizontal_pos
        has_edit = (masks >> (band + length_diffs[pairs]).astype(masks.dtype)) & 1 == 0
        distances[pairs] += (
            has_edit
            & (np.arange(columns.start, columns.stop)[:, None] < shorter_lengths)
        ).sum(0)
    return distances <= max_distances
