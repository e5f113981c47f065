"""Near-duplicate detection with SimHash fingerprints, joined on the anchor points of a covering code.

Two fingerprints within Hamming distance d differ by at most t = d // 2 bits in one of their halves. The anchors for
each half are the 2^26 codewords of the length-31 Hamming code, which has covering radius 1. Each fingerprint is
assigned to the anchor that covers it and replicated to every anchor within the covering radius plus t, so it is
co-located with each match at that match's assigned anchor (Afrati et al. 2014). For d = 3 this averages 31 replicas.
Covering each half separately gives many anchors at a low replication rate: a code of the same size over all 64 bits
would need thousands of replicas.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from lendgauge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from lendgauge.llm.components import connected_components
from lendgauge.llm.corpus import (
    DOCUMENT_ORDER,
    DOCUMENT_KEY,
    TEXT_EXPR,
    VERSION_EXPR,
    build_lookup,
    join_document_results,
)
from lendgauge.llm.linking import find_spanning_edges
from lendgauge.llm.texts import map_texts, pin_text_results, split_words
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.session import checkpoint, spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_CODE_LENGTH = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_MAX_SUPPORTED_DISTANCE = 7


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    words = split_words(texts, lower=True)
    lengths = words.ids.lengths
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    widths = np.minimum(lengths, shingle_words).repeat(counts)
    tokens = words.vocabulary.take(
        words.ids.values[concat_ranges(concat_ranges(words.ids.starts, counts), widths)]
    )
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(widths), tokens), " "
    ).view(pa.binary())
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return Ragged(np.fromiter(hashes, "<u8", len(shingles)), lengths_to_offsets(counts))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Compute each text's SimHash, setting the bits that are set in more than half of its shingle hashes."""
    hashes = _hash_shingles(texts, shingle_words)
    byte_planes = np.ascontiguousarray(hashes.values.view(np.uint8).reshape(-1, 8).T)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = hashes.sums(byte_planes[bit // 8] & (1 << bit % 8) != 0)
        fingerprints |= (2 * votes > hashes.lengths).astype(np.uint64) << bit
    return [fingerprints.view(np.int64)]


def _build_syndrome_table(max_weight: int) -> list[list[int]]:
    """Map each syndrome to the error patterns of at most `max_weight` bits that correct a word to a codeword."""
    error_patterns = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(max_weight + 1):
        for bits in combinations(range(_CODE_LENGTH), weight):
            error_patterns[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return error_patterns


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"bit_count(word & {mask}) % 2 * {2**check}"
        for check, mask in enumerate(parity_masks)
    )
    syndrome_table = f"from_json('{_build_syndrome_table(_COVERING_RADIUS + max_distance // 2)}', 'array<array<bigint>>')"

    halves = with_columns(fingerprints, half="explode(array(0, 1))")
    words = with_columns(
        halves, word=f"shiftrightunsigned(node, 32 * half) & {2**_CODE_LENGTH - 1}"
    )
    return select_columns(
        with_columns(words, step=f"explode({syndrome_table}[{syndrome}])"),
        "node",
        item="node",
        bucket="(word ^ step) * 2 + half",
        resident=f"bit_count(step) <= {_COVERING_RADIUS}",
    )


def _make_hamming_matcher(
    max_distance: int, items: pa.Array
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    fingerprints = items.to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        <= max_distance
    )


def cluster_fingerprints(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add `root`, the smallest `fingerprint` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. The input is read twice.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}.")
    nodes = spread(
        checkpoint(select_columns(df, node="fingerprint").distinct()), "node"
    )
    edges = find_spanning_edges(
        _replicate_to_anchors(nodes, max_distance),
        partial(_make_hamming_matcher, max_distance),
    )
    roots = select_columns(
        connected_components(edges), fingerprint="node", root="component"
    )
    return with_columns(
        build_lookup(roots, ["fingerprint"]).join(df, "left"),
        root="coalesce(root, fingerprint)",
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and the `first` document of its cluster (null for singleton clusters)."""
    texts = select_columns(documents, "doc_id", version=VERSION_EXPR, text=TEXT_EXPR)
    fingerprints = pin_text_results(
        map_texts(
            texts, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
        )
    )
    clustered = cluster_fingerprints(fingerprints, max_distance)
    representatives = (
        aggregate_by(
            clustered, ["root"], first=f"min(struct({DOCUMENT_ORDER}))", n="count(*)"
        )
        .filter("n > 1")
        .drop("n")
    )
    return build_lookup(representatives, ["root"]).join(clustered, "left")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, labelling each connected component by its lowest id.

    Shingles are word n-grams over the full text, ASCII lower-cased, joined with spaces and hashed with XXH64. A text
    shorter than `shingle_words` yields one shingle. Null texts and texts with no words get fingerprint 0, which is
    matched like any other. Tied bits resolve to 0. Duplicate rows are preserved, and component_id is null only if all
    ids in the component are null. Other columns are ignored. Empty input produces empty output.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    return select_columns(
        clustered,
        "doc_id",
        "fingerprint",
        component_id="coalesce(first.doc_id, doc_id)",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each `find_near_duplicate_groups` group, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _cluster_documents(documents, shingle_words, max_distance).filter(
        "first IS NOT NULL"
    )
    keep_flags = aggregate_by(
        members,
        DOCUMENT_KEY,
        stays=f"any(first = struct({DOCUMENT_ORDER}))",
        n="count(*)",
    )
    duplicates = checkpoint(keep_flags.filter("NOT stays OR n > 1").drop("n"))
    flagged = join_document_results(documents, duplicates)
    deduplicated = flagged.filter("stays IS NULL")
    if duplicates.filter("stays").count():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("row.*")


def drop_near_duplicates_by_original_text(
    edited: DataFrame,
    originals: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate edited documents whose texts in `originals` are near duplicates, keeping the lowest id per group.

    Line deduplication reduces a near duplicate to the lines that differ, so it can no longer be detected from its
    edited text. A document is kept if its id is null, is missing from `originals`, or maps to multiple groups.
    """
    groups = find_near_duplicate_groups(originals, shingle_words, max_distance)
    combined = stack([groups, select_columns(edited, "doc_id", remains="true")]).filter(
        "doc_id IS NOT NULL"
    )
    eligible_expr = "any(remains) AND min(component_id) = max(component_id)"
    members = checkpoint(
        aggregate_by(
            combined, ["doc_id"], component_id="min(component_id)", known=eligible_expr
        ).filter("known")
    )
    representatives = aggregate_by(
        members, ["component_id"], first="min(doc_id)", n="count(*)"
    ).filter("n > 1")
    duplicates = (
        build_lookup(representatives, ["component_id"])
        .join_split(members, ["doc_id"])
        .filter("doc_id != first")
    )
    rows = select_columns(edited, "doc_id", version=VERSION_EXPR, row="struct(*)")
    return (
        build_lookup(duplicates.select("doc_id"), ["doc_id"])
        .join_split(rows, ["version"], "anti")
        .select("row.*")
    )
