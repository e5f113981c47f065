"""Test packing against a naive best-fit decreasing reference, and check that token ids round-trip exactly."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendgauge.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from lendgauge.llm.queries import best_fit_packing
from lendgauge.llm.tokenizing import TextEncoder, read_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text


def reference_token_ids(texts, tokenizer_json=None):
    tokenizer = Tokenizer.from_str(tokenizer_json or read_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(rows, capacity):
    for row, ids in zip(
        rows, reference_token_ids([row[1] for row in rows]), strict=True
    ):
        ids = np.array([*ids, 2], "<u4")
        stops = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, stop) in enumerate(
            zip([0, *stops], stops, strict=False)
        ):
            yield row[0], chunk_index, start, stop - start, ids[start:stop].tobytes()


def reference_fill_levels(lengths, capacity):
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index
            for index, level in enumerate(fill_levels)
            if level + length <= capacity
        ]
        if candidate_bins:
            fill_levels[max(candidate_bins, key=fill_levels.__getitem__)] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def get_contiguous_fill_levels(placements):
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    return sorted(fill_levels.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(name):
    parts = [
        *" \t\n\r\x0b\x1c\x85  　.,'!1aZé漢😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ((_, ids),) = TextEncoder(tokenizer_json).encode([pa.record_batch({"text": texts})])
    assert [
        tokens.tolist() for tokens in np.split(ids.values, ids.offsets[1:-1])
    ] == reference_token_ids(texts, tokenizer_json)


@pytest.mark.background
def test_special_token_in_text_keeps_its_id(spark):
    (chunk,) = tokenize_and_split(
        corpus(spark, [(1, "a <|endoftext|> b")]).coalesce(1)
    ).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [64, 220, 50256, 275, 2]


@pytest.mark.parametrize("capacity", [1, 2, 7, 16, 100])
def test_plan_matches_naive_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        lengths = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(0, 200))
        ]
        placements = [
            (
                step.first_sequence + index // step.each,
                step.first_offset + index % step.each * step.length,
                step.length,
            )
            for step in best_fit_decreasing(Counter(lengths), capacity)
            for index in range(step.pieces)
        ]
        assert get_contiguous_fill_levels(placements) == reference_fill_levels(
            lengths, capacity
        )


def test_plan_stays_small_for_a_trillion_chunks():
    counts = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    plan = list(best_fit_decreasing(counts, 1024))
    assert (
        sum(step.pieces for step in plan) == sum(counts.values())
        and len(plan) < 10 * 1024
    )


@pytest.mark.background
def test_query_matches_brute_force(spark, data_dir):
    expected = sorted(
        reference_chunks(
            spark.read.parquet(f"{data_dir}/documents.parquet").collect(), 1024
        )
    )
    actual = sorted(best_fit_packing(spark, data_dir).collect())
    assert [row[:5] for row in actual] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    fill_levels = get_contiguous_fill_levels(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fill_levels == reference_fill_levels([row.length for row in actual], 1024)


@pytest.mark.background
def test_edge_case_rows_and_very_long_texts_round_trip(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 30_000)),
        (2, " the" * 63),
        (3, " the" * 64),
    ]
    packed = pack_pieces(
        tokenize_and_split(corpus(spark, rows), capacity=64).selectExpr(
            "*", "'old' AS offset"
        ),
        64,
    )
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    actual = (
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    )
    assert Counter(actual) == Counter(reference_chunks(rows, 64))
    assert max(map(len, sequences.values())) == 4 * 64


@pytest.mark.background
def test_empty_table(spark):
    assert pack_pieces(tokenize_and_split(corpus(spark, []))).collect() == []
