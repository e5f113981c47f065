"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al. 2024).

Pieces of equal length are interchangeable in best-fit decreasing, so the algorithm only needs a histogram of piece
lengths. It runs once on that histogram, tracking ranges of equally full sequences instead of individual ones. Spark
then numbers the pieces of each length and looks up their positions in the plan. The result matches a sequential pass
over the whole corpus and avoids the partially filled sequence that per-shard packing leaves in every shard.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.errors import IntegrityError
from lendgauge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from lendgauge.llm.corpus import TEXT_EXPR, build_lookup
from lendgauge.llm.texts import pin_text_results
from lendgauge.llm.tokenizing import TextEncoder, read_tokenizer
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    aggregate_by,
    create_small_df,
)
from lendgauge.operators.ordering import SLICE, with_row_numbers
from lendgauge.session import get_slice_count

SEQUENCE_TOKENS = 1024
END_ID = 2


class OpenSequences:
    """Ranges of sequence ids indexed by free space, with a segment tree storing the maximum free space per subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Register a range of sequences that can each hold `free_space` more tokens."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for `length` in logarithmic time. Return (free space, sequence ids), or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids


class Placement(NamedTuple):
    """An assignment of equal-length pieces, `each` per sequence, starting at `first_piece` and `first_sequence`."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for a histogram of piece lengths. Capacity bounds runtime and output size, regardless of counts.

    Once a sequence receives a piece, it remains the best fit for pieces of that length until no more fit.
    """
    sequences = OpenSequences(capacity)
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            if (best_fit := sequences.take_tightest(length)) is None:
                new_ids = range(
                    n_sequences, n_sequences - (-n_remaining // (capacity // length))
                )
                best_fit = (capacity, new_ids)
                n_sequences = new_ids.stop
            free_space, sequence_ids = best_fit
            per_sequence = min(free_space // length, n_remaining)
            used_ids = sequence_ids[: n_remaining // per_sequence]
            yield Placement(
                length,
                n_placed,
                len(used_ids) * per_sequence,
                sequence_ids.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed += len(used_ids) * per_sequence
            sequences.add(free_space, sequence_ids[len(used_ids) :])
            sequences.add(free_space - per_sequence * length, used_ids)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize full texts, append `end_id`, and split into pieces of `capacity` tokens. Only piece 0 can be shorter.

    The result has doc_id, piece, start, length and `ids`, encoded as little-endian uint32. Null and empty texts produce
    only the end id. Rows with null ids and duplicate rows are treated as regular documents, and other columns are
    ignored. The tokenizer file is read on the machine that submitted the application.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in TextEncoder(broadcast_tokenizer.value).encode(batches):
            n_extra_pieces = ids.lengths // capacity
            first_length = ids.lengths % capacity + 1
            doc_indices = np.repeat(np.arange(len(batch)), n_extra_pieces + 1)
            piece_indices = concat_ranges(
                np.zeros(len(batch), np.int64), n_extra_pieces + 1
            )
            lengths = np.where(piece_indices == 0, first_length[doc_indices], capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_length[doc_indices] + piece_indices * capacity - lengths,
                "length": lengths,
                "ids": Ragged(
                    np.insert(ids.values, ids.offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ).to_bytes(),
            }
            yield pa.record_batch(columns)

    texts_df = select_columns(documents, "doc_id", text=TEXT_EXPR)
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace `sequence_id` and `offset`. Every row must have a `length` between 1 and `capacity`.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in a pseudorandom order
    that separates duplicate documents and is deterministic for the same input files. Empty input produces empty output.
    """
    df = pin_text_results(
        select_columns(
            pieces,
            "length",
            luck="xxhash64(monotonically_increasing_id())",
            row="struct(*)",
        )
    )
    validated_df = with_columns(
        df, length=f"if(length BETWEEN 1 AND {capacity}, length, NULL)"
    )
    counts = dict(aggregate_by(validated_df, ["length"], n="count(*)").collect())
    if None in counts:
        raise IntegrityError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    placements_df = create_small_df(
        pieces.sparkSession, best_fit_decreasing(counts, capacity), schema
    )
    plan = build_lookup(
        aggregate_by(placements_df, ["length"], placements="collect_list(struct(*))"),
        ["length"],
    )

    sliced_df = with_columns(
        df, **{SLICE: f"pmod(luck, {get_slice_count(pieces.sparkSession)})"}
    )
    numbered_df = plan.join(with_row_numbers(sliced_df, ["length"], ["luck"], "number"))
    matching_placement = "filter(placements, p -> number BETWEEN p.first_piece + 1 AND p.first_piece + p.pieces)"
    packed_df = select_columns(
        numbered_df.selectExpr("row", "number", f"inline({matching_placement})"),
        "row",
        sequence_id="first_sequence + (number - 1 - first_piece) DIV each",
        offset="first_offset + (number - 1 - first_piece) % each * length",
    )
    row = (
        packed_df["row"]
        .withField("sequence_id", packed_df["sequence_id"])
        .withField("offset", packed_df["offset"])
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return select_columns(
        aggregate_by(packed_df, ["sequence_id"], members=sorted_pieces),
        "sequence_id",
        ids="aggregate(members.ids, X'', (whole, part) -> concat(whole, part))",
        doc_ids="members.doc_id",
        lengths="members.length",
    )
