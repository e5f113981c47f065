"""A bidirectional FM-index over a delimited vocabulary, with vectorized word search (Lam et al. 2009).

A match is a pair of equal-sized suffix array intervals: one for the pattern in the text, and one for the reversed
pattern in the reversed text. It can therefore be extended in either direction. Two search schemes find all words at
edit distance one (Kucherov, Salikhov and Tsur 2016): each matches one half exactly, from the middle outwards, then
matches the other half with one error.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from lendgauge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

LEFT, RIGHT = -1, 1

_DELIMITER = 0


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text by prefix doubling, comparing at least the first `depth` symbols."""
    ranks, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1]
        ranks = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        prefix_length *= 2
    return np.argsort(ranks)


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a text, stored as a wavelet matrix to count symbols in any interval."""

    def __init__(self, text: np.ndarray, depth: int, alphabet_size: int):
        self.suffixes = _build_suffix_array(text, depth)
        symbols = text[self.suffixes - 1]
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._levels.append((bit, lengths_to_offsets(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        unique_symbols, first_indices, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._to_rank = np.zeros(alphabet_size, np.int32)
        self._to_rank[unique_symbols] = lengths_to_offsets(counts)[:-1] - first_indices

    def prepend(
        self, low: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending a symbol to each interval's pattern.

        Returns the new lower bounds and sizes, and the number of suffixes in each input interval that are preceded
        by a smaller symbol.
        """
        smaller_counts = np.zeros_like(size)
        for bit, zero_counts in self._levels:
            is_one = symbols >> bit & 1 == 1
            zeros_before = zero_counts[low]
            zeros_within = zero_counts[low + size] - zeros_before
            smaller_counts += zeros_within * is_one
            low = np.where(is_one, zero_counts[-1] + low - zeros_before, zeros_before)
            size = np.where(is_one, size - zeros_within, zeros_within)
        return low + self._to_rank[symbols], size, smaller_counts

    def preceding(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (interval, symbol) for every distinct symbol that precedes a suffix in each interval."""
        intervals, symbols = np.arange(len(low)), np.zeros(len(low), np.int32)
        for bit, zero_counts in self._levels:
            zeros_before = zero_counts[low]
            zeros_within = zero_counts[low + size] - zeros_before
            branches = (
                (zeros_before, zero_counts[-1] + low - zeros_before),
                (zeros_within, size - zeros_within),
                (symbols, symbols | 1 << bit),
            )
            non_empty = np.flatnonzero(np.concatenate(branches[1]))
            low, size, symbols, intervals = (
                np.concatenate(pair)[non_empty] for pair in (*branches, [intervals] * 2)
            )
        return intervals, symbols


class _SearchState(NamedTuple):
    """State of each active search: the query, its next symbol position, and both intervals with their shared size."""

    query: np.ndarray
    place: np.ndarray
    low: np.ndarray
    mirrored_low: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        """Return the selected subset of searches."""
        return _SearchState(*(field[selection] for field in self))


class WordIndex:
    """An FM-index of the words at positions `indexed`. Any entry of `words` can be used as a query."""

    def __init__(self, words: Ragged, indexed: np.ndarray):
        alphabet, codes = np.unique(words.values, return_inverse=True)
        self._patterns = np.insert(
            codes.astype(np.int32) + 1, words.offsets, _DELIMITER
        )
        self._starts = words.starts + np.arange(1, words.row_count + 1)
        self._lengths = words.lengths

        delimited_lengths = self._lengths[indexed] + 1
        text = self._patterns[
            concat_ranges(self._starts[indexed] - 1, delimited_lengths)
        ]
        self._text_length = len(text)
        self._growing = {
            side: _BurrowsWheelerTransform(
                text[::-side], delimited_lengths.max() + 1, len(alphabet) + 1
            )
            for side in (LEFT, RIGHT)
        }
        # Suffixes starting with a delimiter sort first, and each marks the start of a word.
        self._word_at = indexed[
            np.searchsorted(
                lengths_to_offsets(delimited_lengths),
                self._growing[LEFT].suffixes[: len(indexed)],
            )
        ]

    def _extend(
        self, matches: _SearchState, side: int, symbols: np.ndarray
    ) -> _SearchState:
        """Extend each pattern by one symbol on the given side. Patterns with no match are returned with size 0."""
        low, opposite_low = (matches.low, matches.mirrored_low)[::-side]
        low, size, smaller_counts = self._growing[side].prepend(
            low, matches.size, symbols
        )
        return _SearchState(
            matches.query,
            matches.place + side,
            *(low, opposite_low + smaller_counts)[::-side],
            size,
        )

    def _match_to_end(self, matches: _SearchState, side: int) -> _SearchState:
        """Match the rest of each query exactly, up to and including its delimiter on the given side."""
        finished = [matches.take(slice(0))]
        while len(matches.query):
            symbols = self._patterns[matches.place]
            matches = self._extend(matches, side, symbols)
            finished.append(
                matches.take(
                    np.flatnonzero((matches.size > 0) & (symbols == _DELIMITER))
                )
            )
            matches = matches.take(
                np.flatnonzero((matches.size > 0) & (symbols != _DELIMITER))
            )
        return _SearchState(*map(np.concatenate, zip(*finished, strict=True)))

    def _substitute(self, matches: _SearchState, side: int) -> _SearchState:
        """Extend each match with every adjacent character in the text that differs from the query's next character."""
        low = matches.low if side == LEFT else matches.mirrored_low
        match_indices, symbols = self._growing[side].preceding(low, matches.size)
        is_mismatch = (symbols != _DELIMITER) & (
            symbols != self._patterns[matches.place[match_indices]]
        )
        return self._extend(
            matches.take(match_indices[is_mismatch]), side, symbols[is_mismatch]
        )

    def search(
        self, queries: np.ndarray, side: int, is_deletion: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, indexed word) pairs that differ by one edit in the half given by `side`.

        The edit deletes a query character if `is_deletion` is set and substitutes one otherwise. For odd-length words,
        the left half is the shorter one. A deletion within a run of equal characters is attributed to the last of
        them, so the two sides never return the same pair.
        """
        midpoints = self._starts + (self._lengths - is_deletion) // 2
        first_inexact = midpoints if side == RIGHT else midpoints + is_deletion - 1
        zeros = np.zeros(len(queries), np.int32)
        initial_state = _SearchState(
            queries,
            first_inexact[queries] - side,
            zeros,
            zeros,
            zeros + self._text_length,
        )
        exact = self._match_to_end(initial_state, -side)

        exact = exact._replace(place=first_inexact[exact.query])
        while len(
            (
                exact := exact.take(
                    (exact.size > 0) & (self._patterns[exact.place] != _DELIMITER)
                )
            ).query
        ):
            symbols = self._patterns[exact.place]
            if is_deletion:
                in_half = (exact.place >= midpoints[exact.query]) == (side == RIGHT)
                is_run_end = symbols != self._patterns[exact.place + 1]
                edited = exact._replace(place=exact.place + side).take(
                    in_half & is_run_end
                )
            else:
                edited = self._substitute(exact, side)
            matches = self._match_to_end(edited, side)
            yield matches.query.repeat(matches.size), self._word_at[
                concat_ranges(matches.low, matches.size)
            ]
            exact = self._extend(exact, side, symbols)
