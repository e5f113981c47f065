"""Build shingle sets for a corpus and filter each to its shared shingles, sorted by ascending frequency.

Frequencies are counted over all distinct sets. Postings are shuffled in packed blocks: first by shingle for counting,
then, for shared shingles only, by set for reassembly. Each shingle is represented by its 64-bit hash.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import (
    Ragged,
    SpanHasher,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from lendgauge.llm.corpus import DOCUMENT_KEY, TEXT_EXPR, VERSION_EXPR, build_lookup
from lendgauge.llm.texts import (
    map_texts,
    pin_text_results,
    release_memory,
    split_words,
    slice_text_batches,
)
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.session import checkpoint

# Target number of postings per task, at roughly 60 bytes each.
POSTINGS_PER_SHARD = 2**21

# Postings sampled per shard to detect hot shingles that would overload a shard. Sampling does not affect results.
_PROBES_PER_SHARD = 512
_MAX_HOT_SHINGLES = 2**20
_SLICE_BYTES = 2**22

_OWNER_DTYPE = np.dtype([("node", "<i8"), ("size", "<i4")])
_PACKED_DTYPES = {
    "shingles": np.dtype("<u8"),
    "owners": _OWNER_DTYPE,
    "frequencies": np.dtype("<f4"),
}


def build_shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the distinct shingle hashes of each text after ASCII lower-casing.

    A text shorter than the shingle size yields one shingle, and a text with no words yields none.
    """
    vocabulary, word_ids = split_words(texts, lower=True)
    word_bytes = Ragged.from_bytes(vocabulary)
    word_hashes = SpanHasher(word_bytes.values + np.uint16(1))(
        word_bytes.starts, word_bytes.lengths
    )
    counts = np.maximum(word_ids.lengths - words + 1, word_ids.lengths > 0)
    shingles = SpanHasher(word_hashes[word_ids.values])(
        concat_ranges(word_ids.starts, counts),
        np.minimum(word_ids.lengths, words).repeat(counts),
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    unique_indices = run_offsets(Ragged(shingles, offsets).owners(), shingles)[:-1]
    return Ragged(shingles[unique_indices], np.searchsorted(unique_indices, offsets))


def _summarise_sets(words: int, probe_spacing: int, texts: pa.Array) -> list:
    """Return each set's size, the high and low halves of its digest, and its sampled shingles."""
    sets = build_shingle_sets(texts, words)
    high, low = (
        sets.sums(values.view(np.int64))
        for values in (sets.values, splitmix64(sets.values))
    )
    is_sampled = (
        splitmix64(sets.values + high.view(np.uint64).repeat(sets.lengths))
        % probe_spacing
        == 0
    )
    samples = Ragged(
        sets.values[is_sampled].view(np.int64),
        lengths_to_offsets(sets.sums(is_sampled)),
    )
    return [sets.lengths, high, low, samples.to_lists()]


def _pack(keys: np.ndarray, n_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Partition the columns by key and serialise them to bytes, one row per non-empty shard."""
    shard_ids = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    packed = {
        name: Ragged(values.take(order), offsets).to_bytes()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack(batches: Iterable[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    non_empty_batches = list(filter(len, batches))
    column_chunks = (
        [Ragged.from_bytes(batch[name]).values for batch in non_empty_batches]
        or [np.empty(0, np.uint8)]
        for name in names
    )
    return [
        np.concatenate(chunks).view(_PACKED_DTYPES[name])
        for name, chunks in zip(names, column_chunks, strict=True)
    ]


class _ShingleCounter(NamedTuple):
    """The three stages of shingle counting.

    Hot shingles (`hot`, sorted ascending) are salted across all shards and use estimated frequencies.
    """

    words: int
    shards: int
    hot: np.ndarray
    hot_frequencies: np.ndarray

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a posting for each shingle of each text, partitioned by shingle."""
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            nodes, first_indices = np.unique(batch["node"], return_index=True)
            sets = build_shingle_sets(batch["text"].take(first_indices), self.words)
            owners = np.asarray(
                np.rec.fromarrays([nodes, sets.lengths], _OWNER_DTYPE)
            ).repeat(sets.lengths)
            shard_keys = sets.values.copy()
            is_hot = np.isin(sets.values, self.hot)
            shard_keys[is_hot] = splitmix64(
                shard_keys[is_hot] + owners["node"][is_hot].view(np.uint64)
            )
            yield _pack(shard_keys, self.shards, shingles=sets.values, owners=owners)
        release_memory()

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count one shard's shingles and emit the postings of those that occur more than once, partitioned by set."""
        shingles, owners = _unpack(batches, "shingles", "owners")
        unique_shingles, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_hot = np.isin(unique_shingles, self.hot)
        counts[is_hot] = self.hot_frequencies[
            np.searchsorted(self.hot, unique_shingles[is_hot])
        ]
        shared_indices = np.flatnonzero(counts[inverse] > 1)
        owners = owners.take(shared_indices)
        frequencies = counts[inverse[shared_indices]].astype(np.float32)
        shard_keys = splitmix64(owners["node"].astype(np.uint64))
        yield _pack(
            shard_keys,
            self.shards,
            shingles=shingles[shared_indices],
            owners=owners,
            frequencies=frequencies,
        )
        release_memory()

    @staticmethod
    def gather(
        min_percent: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reassemble the sets in one shard that share at least `min_percent` of their shingles.

        Postings are deduplicated because duplicate input rows may have emitted the same set twice.
        """
        shingles, owners, frequencies = _unpack(batches, *_PACKED_DTYPES)
        _, inverse, counts = np.unique(
            owners["node"], return_inverse=True, return_counts=True
        )
        indices = np.flatnonzero(
            100 * counts[inverse] >= min_percent * owners["size"].astype(np.int64)
        )
        indices = indices[
            np.lexsort((shingles[indices], frequencies[indices], inverse[indices]))
        ]
        indices = indices[run_offsets(inverse[indices], shingles[indices])[:-1]]
        offsets = run_offsets(inverse[indices])
        owner_columns = {
            name: owners[name][indices[offsets[:-1]]].astype(np.int64)
            for name in _OWNER_DTYPE.names
        }
        list_columns = {
            "shingles": shingles[indices].view(np.int64),
            "frequencies": frequencies[indices],
        }
        yield pa.record_batch(
            owner_columns
            | {
                name: Ragged(values, offsets).to_lists()
                for name, values in list_columns.items()
            }
        )


class ShingleSets:
    """The shingle sets of a corpus.

    `rows` holds each document's doc_id, set `size` and `digest`. `distinct` assigns a `node` id to each distinct
    non-empty set.
    """

    def __init__(
        self, documents: DataFrame, words: int, shard_postings: int = POSTINGS_PER_SHARD
    ):
        self._words = words
        self._shard_postings = shard_postings
        self._probe_spacing = math.ceil(shard_postings / _PROBES_PER_SHARD)
        self._texts = select_columns(
            documents, "doc_id", version=VERSION_EXPR, text=TEXT_EXPR
        )
        schema = "size bigint, high bigint, low bigint, probes array<bigint>"
        summaries = map_texts(
            self._texts, partial(_summarise_sets, words, self._probe_spacing), schema
        )
        self.rows = with_columns(
            pin_text_results(summaries), digest="struct(high, low)"
        )
        representatives = aggregate_by(
            self.rows.filter("size > 0"),
            ["digest", "size"],
            example="min(struct(doc_id, version))",
        )
        self.distinct = checkpoint(
            with_columns(representatives, node="monotonically_increasing_id()")
        )

    def _plan_counting(self) -> _ShingleCounter:
        (n_postings,) = aggregate_by(
            self.distinct, postings="coalesce(sum(size), 0)"
        ).first()
        samples = select_columns(
            self.rows, "digest", shingle="explode(probes)"
        ).distinct()
        estimates = aggregate_by(
            samples, ["shingle"], frequency=f"count(*) * {self._probe_spacing}"
        )
        hot_shingles = estimates.filter(
            f"frequency > {max(self._shard_postings // 8, n_postings // _MAX_HOT_SHINGLES, 1)}"
        )
        shingles, frequencies = (
            column.to_numpy() for column in hot_shingles.toArrow().columns
        )
        order = np.argsort(shingles := shingles.view(np.uint64))
        return _ShingleCounter(
            self._words,
            n_postings // self._shard_postings + 1,
            shingles[order],
            frequencies[order],
        )

    def shared(self, min_percent: int) -> DataFrame:
        """Return (node, size, shingles, frequencies) for sets that share at least `min_percent` of their shingles."""
        counter = self._plan_counting()
        representatives = build_lookup(
            self.distinct.select("example.*", "node"), DOCUMENT_KEY
        ).join_even(self._texts)
        schema = "shard int, shingles binary, owners binary"
        postings = representatives.select("node", "text").mapInArrow(
            counter.post, schema
        )
        shared_postings = postings.repartitionById(counter.shards, "shard").mapInArrow(
            counter.tally, f"{schema}, frequencies binary"
        )
        return shared_postings.repartitionById(counter.shards, "shard").mapInArrow(
            partial(counter.gather, min_percent),
            "node bigint, size bigint, shingles array<bigint>, frequencies array<float>",
        )
