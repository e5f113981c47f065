"""Encode texts as token IDs using a `tokenizers` tokenizer file.

Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed boundaries and the
chunks are deduplicated before tokenization. Other tokenizers receive the full texts.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lendgauge.errors import MissingInputError
from lendgauge.llm.arrays import Ragged, lengths_to_offsets
from lendgauge.llm.texts import Words, is_space, release_memory, slice_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = "<u4"

# Bytes of text buffered for chunk deduplication, and bytes sent to the tokenizer per call.
_SHARED_BYTES = 40 * 2**20
_ENCODED_BYTES = 2**13
_CHUNKS_PER_STRING = 64

# UTF-8 leading bytes of all whitespace and control characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to the byte-level BPE tokenizer in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Mark the last whitespace byte before each word. The pre-tokenizer splits there regardless of preceding text."""
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = is_space(data[:-1]) & starts_word[data[1:]]
    # Exclude the last byte of each text, since its lookahead byte belongs to the next text.
    starts[offsets - 1] = False
    return starts


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Ragged(data, offsets).to_bytes().view(pa.string())


def _split_into_chunks(texts: pa.Array, starts_word: np.ndarray) -> Words:
    """Split texts before each word, and between a letter and a following comma or period."""
    data, offsets = Ragged.from_bytes(texts)
    lowered, next_bytes = data[:-1] | 0x20, data[1:]
    is_boundary = _find_word_starts(data, offsets, starts_word)
    is_boundary[1:-1] |= (
        (lowered >= ord("a"))
        & (lowered <= ord("z"))
        & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = pc.dictionary_encode(_to_string_array(data, chunk_offsets))
    return Words(
        encoded.dictionary,
        Ragged(encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, offsets)),
    )


def _is_chunk_safe(token: AddedToken) -> bool:
    """Return whether an added token always fits within one chunk and matches regardless of context."""
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    return (
        not is_context_sensitive
        and re.fullmatch(r"(?!.*[,.])[!-~]+", token.content) is not None
    )


class TextEncoder:
    """Tokenizes without truncating, padding or inserting special tokens. Special tokens in the text map to their IDs."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._may_cut = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
            and all(map(_is_chunk_safe, added_tokens))
        )
        # Added tokens are extracted first, so whitespace before one is trailing whitespace, not a word start.
        self._starts_word = ~_MAY_START_SPACE
        self._starts_word[[token.content.encode()[0] for token in added_tokens]] = False
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        release_memory()

    def _ids(self, texts: pa.Array) -> Ragged:
        values = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = []
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], _ENCODED_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            values.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    TOKEN_ID_DTYPE,
                )
            )
            lengths.extend(map(len, encodings))
        return Ragged(
            np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _chunk_ids(self, chunks: pa.Array) -> Ragged:
        """Concatenate chunks at word starts, tokenize them in bulk, and recover per-chunk IDs from token byte lengths."""
        data, offsets = Ragged.from_bytes(chunks)
        joins_previous = _find_word_starts(data, offsets, self._starts_word)[offsets]
        joins_previous[::_CHUNKS_PER_STRING] = False
        ids = self._ids(_to_string_array(data, offsets[~joins_previous])).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _resolve(
        self, slices: list[tuple[pa.RecordBatch, Words]]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        encoded = pc.dictionary_encode(
            pa.chunked_array([chunks.vocabulary for _, chunks in slices])
        ).combine_chunks()
        release_memory()
        token_lookup = self._chunk_ids(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        for batch, (vocabulary, chunks) in slices:
            batch_indices, indices = np.split(indices, [len(vocabulary)])
            yield batch, Ragged(batch_indices[chunks.values], chunks.offsets).expand(
                token_lookup
            )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Tokenize the `text` column, yielding (remaining columns, token IDs) for each batch slice."""
        buffer, buffered_bytes = [], 0
        for batch in slice_text_batches(batches):
            if not self._may_cut:
                yield batch.drop_columns("text"), self._ids(batch["text"])
                continue
            # Copy the other columns, since a view would also keep the text in memory.
            passthrough = batch.drop_columns("text").take(np.arange(len(batch)))
            buffer.append(
                (passthrough, _split_into_chunks(batch["text"], self._starts_word))
            )
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _SHARED_BYTES:
                yield from self._resolve(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._resolve(buffer)
