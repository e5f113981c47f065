"""Group the spelling variants in a corpus under their canonical forms using FM-index search schemes.

Two words at edit distance 1 share the left or right half of the shorter word. Spark partitions the vocabulary by these
halves and splits skewed buckets into size-bounded tiles. Each task indexes its words, searches them with the scheme
for their half, and returns one summary per word instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import Ragged, run_offsets, rebatch_by_key
from lendgauge.llm.corpus import TEXT_EXPR, build_lookup
from lendgauge.llm.fm_index import LEFT, RIGHT, WordIndex
from lendgauge.llm.linking import TILE_WEIGHT, tile_buckets
from lendgauge.llm.texts import to_code_points, release_memory
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    stack,
    aggregate_by,
    explode_variants,
)
from lendgauge.session import checkpoint

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10

LETTERS_PER_TILE = 2**18
_ROWS_PER_INDEX = 2**16
_SEARCH_SCHEMES = tuple(product((LEFT, RIGHT), (False, True)))
_SUMMARY_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_letter_runs(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return (doc_id, word) for every maximal run of Latin-1 letters, ASCII lower-cased. Null texts yield no rows."""
    runs_expr = (
        rf"regexp_extract_all({TEXT_EXPR}, r'[A-Za-z\xC0-\xFF]{{{min_length},}}+', 0)"
    )
    words = select_columns(
        documents, "doc_id", word=f"explode_outer({runs_expr})"
    ).filter("word IS NOT NULL")
    lowercase_expr = f"translate(word, '{ascii_uppercase}', '{ascii_lowercase}')"
    # `translate` is slow, so skip it for the majority of words that have no upper-case letter.
    return with_columns(words, word=f"if(word RLIKE '[A-Z]', {lowercase_expr}, word)")


def _build_search_keys(vocabulary: DataFrame) -> DataFrame:
    """Emit blocking keys for each word: its two halves, and the halves of a word one letter shorter."""

    def build_key_exprs(side: int, shorter: bool) -> dict[str, str]:
        length = f"(letters - {int(shorter)})"
        half = (
            f"left(word, int({length} DIV 2))"
            if side == RIGHT
            else f"right(word, int(({length} + 1) DIV 2))"
        )
        item = f"struct(word, n, {side} AS side)"
        return {
            "bucket": f"xxhash64({side}, {length}, {half})",
            "resident": str(not shorter),
            "item": item,
        }

    with_lengths = with_columns(vocabulary, letters="length(word)", node="hash(word)")
    return explode_variants(
        with_lengths,
        (build_key_exprs(*scheme) for scheme in _SEARCH_SCHEMES),
        "node",
        "letters",
    )


def _filter_candidate_tiles(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the tiles that can produce a match: those with multiple rows, at least one of them indexed."""
    tiles = Ragged(rows["tile"].to_numpy(), run_offsets(rows["tile"].to_numpy()))
    is_candidate = (tiles.lengths > 1) & (tiles.sums(np.asarray(rows["indexed"])) > 0)
    return rows.filter(is_candidate.repeat(tiles.lengths))


def _summarise_tiles(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour for each row that has neighbours in its tile."""
    words, counts, sides = rows["item"].flatten()
    tiles, is_probe, is_resident = (
        np.asarray(rows[name]) for name in ("tile", "probing", "resident")
    )
    order = pc.sort_indices(
        rows["item"], [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(order)

    index = WordIndex(to_code_points(words), np.flatnonzero(rows["indexed"]))
    n_neighbours = np.zeros(len(rows), np.int64)
    best_ranks = np.full(len(rows), len(rows))
    for side, shorter in _SEARCH_SCHEMES:
        queries = np.flatnonzero(
            is_probe & (sides.to_numpy() == side) & (is_resident != shorter)
        )
        for pairs in map(np.stack, index.search(queries, side, shorter)):
            # Drop cross-tile pairs, since each is also found within the one tile it belongs to.
            pairs = pairs[:, tiles[pairs[0]] == tiles[pairs[1]]]
            # Equal-length matches are symmetric, but shorter words never search for longer ones, so mirror those pairs.
            word_indices, neighbour_indices = (
                np.hstack([pairs, pairs[::-1]]) if shorter else pairs
            )
            np.add.at(n_neighbours, word_indices, 1)
            np.minimum.at(best_ranks, word_indices, ranks[neighbour_indices])
    matched_indices = np.flatnonzero(n_neighbours)
    best_indices = order[best_ranks[matched_indices]]
    columns = [
        words.take(matched_indices),
        n_neighbours[matched_indices],
        words.take(best_indices),
        counts.take(best_indices),
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(
        _summarise_tiles,
        filter(
            len,
            map(
                _filter_candidate_tiles,
                rebatch_by_key(batches, "tile", _ROWS_PER_INDEX),
            ),
        ),
    )
    release_memory()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer jumping.

    Each iteration doubles the number of hops. Counts strictly increase with every hop, so there are no cycles.
    """
    roots = select_columns(forms.filter("form IS NOT NULL"), "word", root="form")
    while True:
        ancestor_lookup = build_lookup(
            select_columns(roots, root="word", further="root"), ["root"]
        )
        with_ancestors = checkpoint(ancestor_lookup.join_split(roots, ["word"], "left"))
        if with_ancestors.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = select_columns(with_ancestors, "word", root="coalesce(further, root)")


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = MIN_FREQUENCY_RATIO,
    tile_letters: int = LETTERS_PER_TILE,
) -> DataFrame:
    """Map spelling variants to their canonical forms, returning (word, form, root, n, n_near, form_n).

    Only words with at least `min_length` code points and `min_count` occurrences are included. Two words are neighbours
    if they differ by one code point insertion, deletion or substitution. A word's form is its most frequent neighbour
    (ties broken by code point order) if that neighbour is at least `dominance` times as frequent, and null otherwise.
    The root is the end of the chain of forms, or the word itself if it has no form.

    Null words are skipped, duplicate rows are all counted, and words of any length or script are compared in full.
    Other columns are ignored. Empty input produces empty output. `tile_letters` only limits memory use per task.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError(
            "A form must be commoner than its variants, and a word needs a letter."
        )
    counts = aggregate_by(occurrences, ["word"], n="count(*)")
    # Tie the length check to the count to prevent predicate pushdown, so it runs per word rather than per occurrence.
    vocabulary = checkpoint(
        counts.filter(f"if(length(word) >= {min_length}, n, NULL) >= {min_count}")
    )
    tiles = tile_buckets(
        _build_search_keys(vocabulary), f"letters * {TILE_WEIGHT / tile_letters}D"
    ).drop("node")
    summaries = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_search_partition, _SUMMARY_SCHEMA)
    )

    top_neighbour_expr = (
        "min(struct(-best_n AS rarity, best)) FILTER (WHERE best IS NOT NULL)"
    )
    words = aggregate_by(
        stack([vocabulary, summaries]),
        ["word"],
        n="max(n)",
        n_near="sum(n_near)",
        near=top_neighbour_expr,
    )
    thresholded = with_columns(
        words,
        near=f"if(-near.rarity >= {dominance} * n, near, NULL)",
        n_near="coalesce(n_near, 0)",
    )
    forms = checkpoint(
        select_columns(
            thresholded, "word", "n", "n_near", form="near.best", form_n="-near.rarity"
        )
    )
    with_roots = with_columns(
        build_lookup(_resolve_roots(forms), ["word"]).join_even(forms, "left"),
        root="coalesce(root, word)",
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")
