"""Corpus-wide removal of exact and near-duplicate lines using a partition-based edit distance join.

A line that allows k edits is split into k + 1 segments, at least one of which must remain unchanged and near its
original position (Li et al. 2011, "Pass-Join"). Segments are indexed by the line's length class, segment number and
content. Every line probes that index with its substrings at the few possible offsets, and the candidates are verified
by banded bit-parallel edit distance. Hashes are shuffled for all lines, but text is shuffled only for candidates.

Templated lines cause skew because they all hash to the bucket of a common segment. An oversized bucket is split by
stripping the text its lines share and partitioning the remainder into k + 1 segments again, which loses no matches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import Ragged, SpanHasher, lengths_to_offsets, splitmix64
from lendgauge.llm.components import connected_components
from lendgauge.llm.corpus import (
    DOCUMENT_ORDER,
    DOCUMENT_KEY,
    TEXT_EXPR,
    VERSION_EXPR,
    WORD_PATTERN,
    build_lookup,
    join_document_results,
)
from lendgauge.llm.edit_distance import MAX_BAND_WIDTH, within_edit_distance
from lendgauge.llm.linking import find_spanning_edges
from lendgauge.llm.texts import to_code_points, map_texts, pin_text_results
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.joins import salted_join

# Buckets with more lines than this are split. This affects performance only, not the result.
MAX_BUCKET_LINES = 4096

# Segment widths keep this many leading bits, so lines of similar length share a layout and are probed together.
_WIDTH_BITS = 3
_SLICE_BYTES = 2**19
_MAX_SPLIT_DEPTH = 3
_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_MEMBER_COLUMNS = ("bucket", "resident", "node", "item")


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: one character edit per `chars_per_edit` of the shorter line, capped at `max_edits`."""

    max_edits: int = 3
    chars_per_edit: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_BAND_WIDTH or self.chars_per_edit < 2:
            raise ValueError(
                f"max_edits must be 0 to {MAX_BAND_WIDTH}, and chars_per_edit at least 2."
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each pair of lines, given the length of the shorter one."""
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)

    def _layout(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the allowed edits and segment width per length. Characters outside any segment are mid-line."""
        edits = self.edits(lengths)
        base_widths = lengths // (edits + 1)
        dropped_bits = np.maximum(np.frexp(base_widths)[1] - _WIDTH_BITS, 0)
        return edits, base_widths >> dropped_bits << dropped_bits

    def _probed_layouts(
        self, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, bool]]:
        """Yield (line_ids, edits, widths, is_own_layout) for each layout an equal-length or shorter match could have."""
        prev_layout = (-1, -1)
        for length_diff in range(self.max_edits + 1):
            edits, widths = self._layout(np.maximum(lengths - length_diff, 0))
            is_new_layout = (edits != prev_layout[0]) | (widths != prev_layout[1])
            for allowed_edits in range(max(length_diff, 1), self.max_edits + 1):
                line_ids = np.flatnonzero(is_new_layout & (edits == allowed_edits))
                if len(line_ids):
                    yield line_ids, allowed_edits, widths[line_ids], length_diff == 0
            prev_layout = (edits, widths)

    def _segments(self, code_points: Ragged) -> list[np.ndarray]:
        """Return (line_ids, keys, starts, widths) for all probe substrings, sorted by line.

        A key's lowest bit is set if the substring is one of the line's own indexed segments.

        At least one unchanged segment has no more edits on either side than there are segments on that side. Anchoring
        each segment to the nearer end of the line therefore leaves only a few shifts to try.
        """
        hasher = SpanHasher(code_points.values)
        chunks = [np.empty((4, 0), np.int64)]
        for line_ids, edits, widths, is_own_layout in self._probed_layouts(
            code_points.lengths
        ):
            for segment in range(edits + 1):
                max_shift = min(segment, edits - segment)
                left_anchored_starts = (
                    code_points.offsets[line_ids] + max_shift * widths
                )
                starts = (
                    left_anchored_starts
                    if max_shift == segment
                    else code_points.offsets[line_ids + 1] - (max_shift + 1) * widths
                )
                slot_hashes = splitmix64(
                    (widths << 16 | edits << 8 | segment).astype(np.uint64)
                )
                for shift in range(-max_shift, max_shift + 1):
                    shifted_starts = starts + shift * (widths > 0)
                    keys = (hasher(shifted_starts, widths) ^ slot_hashes) << 1 | int(
                        is_own_layout and shift == 0
                    )
                    chunks.append(
                        np.stack(
                            [line_ids, keys.view(np.int64), shifted_starts, widths]
                        )
                    )
        segments = np.hstack(chunks)
        return list(segments.take(np.argsort(segments[0], kind="stable"), axis=1))

    def keys(self, texts: pa.Array) -> list[pa.Array]:
        """Return the index keys that each line probes."""
        line_ids, keys, _, _ = self._segments(to_code_points(texts))
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(line_ids, minlength=len(texts))), keys
            )
        ]

    def rests(self, texts: pa.Array, buckets: pa.Array) -> list[pa.Array]:
        """Return each line's remainders after removing its bucket's segment, one per matching position."""
        code_points = to_code_points(texts)
        line_ids, keys, starts, widths = self._segments(code_points)
        matched_spans = np.stack(
            [line_ids, starts - code_points.offsets[line_ids], widths]
        )[:, keys >> 1 == buckets.to_numpy()[line_ids]]
        lines = texts.to_pylist()
        remainders = [[] for _ in texts]
        for line_id, start, width in matched_spans.T.tolist():
            remainders[line_id].append(
                lines[line_id][:start] + lines[line_id][start + width :]
            )
        return [pa.array(remainders, pa.list_(pa.string()))]

    def matcher(
        self, texts: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a vectorized predicate that tests whether pairs of lines, given by index, are within the tolerance."""
        code_points = to_code_points(texts)
        lengths = code_points.lengths
        signatures = _compute_signatures(code_points)

        def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_distances = self.edits(np.minimum(lengths[left], lengths[right]))
            is_match = (
                np.bitwise_count(signatures[left] ^ signatures[right])
                <= 4 * max_distances
            )
            is_match[is_match] = within_edit_distance(
                code_points, left[is_match], right[is_match], max_distances[is_match]
            )
            return is_match

        return match_pairs


class _RemainderTolerance(EditTolerance):
    """Tolerance for lines stripped of shared text. A remainder, however short, may contain all of the line's edits."""

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return `max_edits` regardless of length."""
        return np.full(len(lengths), self.max_edits)


DEFAULT_TOLERANCE = EditTolerance()


def _compute_signatures(code_points: Ragged) -> np.ndarray:
    """Compute a 64-bit signature per line. Each character bigram flips one bit, so an edit changes at most four."""
    values = code_points.values
    bit_positions = (values[:-1] * np.uint32(0x10001) + values[1:]) * np.uint32(
        0x9E3779B1
    ) >> 26
    prefix_xor = np.zeros(len(values), np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << bit_positions, out=prefix_xor[1:])
    return prefix_xor[code_points.starts] ^ prefix_xor[code_points.offsets[1:] - 1]


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into non-blank lines, each with a 128-bit digest."""
    texts = select_columns(documents, "doc_id", version=VERSION_EXPR, text=TEXT_EXPR)
    lines = texts.selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, text)"
    )
    non_blank_lines = lines.filter(r"btrim(text, ' \t\u000B\u000C\r') != ''")
    return with_columns(
        non_blank_lines,
        digest="struct(xxhash64(text) AS high, xxhash64(1, text) AS low)",
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    exploded = with_columns(lines, key="explode(keys)")
    return with_columns(
        exploded, bucket="shiftright(key, 1)", resident="key & 1 = 1"
    ).drop("keys", "key")


def _common_prefix_length(text_expr: str) -> str:
    """Build a SQL aggregate for the length of a group's longest common prefix, found by comparing its min and max."""
    char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (one, other) -> one <=> other)"
    return f"least(int(array_position(array_append({char_matches}, false), false)) - 1, min(length({text_expr})))"


def _strip_shared_text(members: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Strip the `segment` and the bucket's common prefix and suffix from each `text`."""
    remainder_arrays = map_texts(
        members,
        tolerance.rests,
        "rests array<string>",
        _SLICE_BYTES,
        beside=["segment"],
    )
    remainders = pin_text_results(
        with_columns(remainder_arrays, text="explode(array_distinct(rests))").drop(
            "rests"
        )
    )
    length_aggs = {"shortest": "min(length(text))", "usual": "avg(length(text))"}
    stats = aggregate_by(
        remainders,
        ["bucket"],
        head=_common_prefix_length("text"),
        tail=_common_prefix_length("reverse(text)"),
        **length_aggs,
    )
    with_stats = build_lookup(
        with_columns(stats, tail="least(tail, shortest - head)"), ["bucket"]
    ).join_split(remainders, ["node"])
    stripped_expr = "substr(text, head + 1, length(text) - head - tail)"
    return select_columns(
        with_stats,
        *_MEMBER_COLUMNS,
        text=stripped_expr,
        usual_length="usual - head - tail",
    )


def _split_oversized_buckets(
    members: DataFrame, tolerance: EditTolerance, crowded_lines: int
) -> DataFrame:
    """Split buckets with over `crowded_lines` lines, as long as enough unshared text remains to distinguish the lines."""
    completed, pending = [], with_columns(members, text="item", segment="bucket")
    for _ in range(_MAX_SPLIT_DEPTH):
        bucket_sizes = aggregate_by(pending, ["bucket"], n="count(*)")
        oversized_buckets = build_lookup(
            bucket_sizes.filter(f"n > {crowded_lines}").drop("n"), ["bucket"]
        )
        if oversized_buckets.table.isEmpty():
            break
        remainders = _strip_shared_text(
            oversized_buckets.join_split(pending, ["node"], "semi"), tolerance
        )
        tolerance = _RemainderTolerance(tolerance.max_edits)
        is_splittable = f"usual_length >= {2 * (tolerance.max_edits + 1)}"
        completed += [
            oversized_buckets.join_split(pending, ["node"], "anti"),
            remainders.filter(f"NOT {is_splittable}"),
        ]

        parent_members = with_columns(
            remainders.filter(is_splittable),
            core="text",
            outer_bucket="bucket",
            outer_resident="resident",
        )
        postings = _build_postings(
            pin_text_results(
                map_texts(
                    parent_members, tolerance.keys, "keys array<bigint>", _SLICE_BYTES
                )
            )
        )
        sub_bucket_exprs = {
            "bucket": "xxhash64(outer_bucket, bucket)",
            "resident": "outer_resident AND resident",
        }
        pending = select_columns(
            postings, "node", "item", text="core", segment="bucket", **sub_bucket_exprs
        )
    return stack(df.select(*_MEMBER_COLUMNS) for df in (*completed, pending))


def _cluster_near_duplicates(
    lines: DataFrame, index: DataFrame, tolerance: EditTolerance, crowded_lines: int
) -> DataFrame:
    """Return (digest, line_class) for each distinct line whose cluster representative is another line."""
    buckets = aggregate_by(
        _build_postings(index),
        ["bucket"],
        mixed="min(digest.high) != max(digest.high) AND any(resident)",
    )
    bucket_lookup = build_lookup(buckets.filter("mixed").select("bucket"), ["bucket"])
    digest_lookup = build_lookup(
        bucket_lookup.join_split(_build_postings(index), _LINE_KEY, "semi")
        .select("digest")
        .distinct(),
        ["digest"],
    )
    distinct_lines = (
        digest_lookup.join_split(lines, _LINE_KEY, "semi")
        .select("digest", "text")
        .distinct()
    )
    keyed_lines = map_texts(
        with_columns(distinct_lines, item="text"),
        tolerance.keys,
        "keys array<bigint>",
        _SLICE_BYTES,
    )
    candidates = pin_text_results(
        with_columns(keyed_lines, node="monotonically_increasing_id()")
    )

    members = _split_oversized_buckets(
        bucket_lookup.join_split(_build_postings(candidates), ["node"], "semi"),
        tolerance,
        crowded_lines,
    )
    edges = find_spanning_edges(
        members, tolerance.matcher, weight="1 + octet_length(item) DIV 1024"
    )
    cluster_labels = select_columns(candidates, component="node", line_class="digest")
    clusters = salted_join(
        connected_components(edges), cluster_labels, ["component"], ["node"]
    )
    return clusters.join(candidates.select("node", "digest"), "node").select(
        "digest", "line_class"
    )


def cluster_lines(
    documents: DataFrame,
    tolerance: EditTolerance = DEFAULT_TOLERANCE,
    crowded_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Return (doc_id, version, line_no, line_class) per non-blank line. Transitive matches share a `line_class`."""
    lines = _explode_lines(documents)
    index = pin_text_results(
        map_texts(lines, tolerance.keys, "keys array<bigint>", _SLICE_BYTES)
    )
    cluster_mapping = _cluster_near_duplicates(lines, index, tolerance, crowded_lines)
    clustered_lines = build_lookup(cluster_mapping, ["digest"]).join_split(
        index, _LINE_KEY, "left"
    )
    return select_columns(
        clustered_lines,
        *DOCUMENT_KEY,
        "line_no",
        line_class="coalesce(line_class, digest)",
    )


def _strip_duplicate_lines(documents: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each document as a `row` struct with deduplicated text, along with its `removed` line numbers."""
    lines = with_columns(
        cluster_lines(documents, tolerance), place=f"struct({DOCUMENT_ORDER}, line_no)"
    )
    first_occurrences = (
        aggregate_by(lines, ["line_class"], first="min(place)", n="count(*)")
        .filter("n > 1")
        .drop("n")
    )
    duplicates = (
        build_lookup(first_occurrences, ["line_class"])
        .join_split(lines, _LINE_KEY)
        .filter("place != first")
    )
    removals = aggregate_by(
        duplicates, DOCUMENT_KEY, removed="sort_array(collect_set(line_no))"
    )

    retained_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')"
    # Bind the split to a lambda argument so it is evaluated once, regardless of how Spark inlines this expression.
    text_expr = rf"if(removed IS NULL, row.text, transform(array(split(row.text, '\n')), lines -> {retained_expr})[0])"
    deduplicated = select_columns(
        join_document_results(documents, removals),
        "row",
        text=text_expr,
        removed="coalesce(removed, array())",
    )
    return deduplicated.select(
        deduplicated["row"].withField("text", deduplicated["text"]).alias("row"),
        "removed",
    )


def remove_duplicate_lines(
    documents: DataFrame, tolerance: EditTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Deduplicate lines, keeping the first in each cluster by doc_id and line number.

    Every row is returned with its other columns, its deduplicated `text`, and the zero-based numbers of the removed
    lines in `removed_lines`, which overwrites any column of that name. Lines are split on line feeds and compared in
    full, regardless of length. Blank lines are preserved, null text stays null, and text with all lines removed becomes
    an empty string. Null ids sort last, rows that share an id are ordered by a hash of their text, and duplicate rows
    get identical results. Empty input returns an empty DataFrame.
    """
    deduplicated = _strip_duplicate_lines(documents, tolerance)
    return deduplicated.select(
        deduplicated["row"]
        .withField("removed_lines", deduplicated["removed"])
        .alias("row")
    ).select("row.*")


def filter_duplicate_lines(
    documents: DataFrame, tolerance: EditTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Deduplicate like `remove_duplicate_lines`, but add no column and drop documents that lose all their words."""
    # A plain filter would be pushed down below the text rewrite and evaluate it a second time.
    filter_expr = f"filter(array(row), edited -> size(removed) = 0 OR edited.text RLIKE {WORD_PATTERN})"
    return _strip_duplicate_lines(documents, tolerance).selectExpr(
        f"inline({filter_expr})"
    )
