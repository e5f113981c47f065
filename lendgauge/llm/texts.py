"""Arrow utilities for text columns: size-bounded batching, word splitting and code point conversion."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendgauge.llm.arrays import Ragged, lengths_to_offsets, slice_by_size
from lendgauge.session import checkpoint

# Intermediate arrays use tens of bytes per byte of text, so the slice size bounds task memory.
SLICE_BYTES = 2**21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "3800k"
_SETTING_LOCK = threading.Lock()
_ORIGINAL_SETTINGS: dict[SparkSession, list[str]] = {}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, since the JVM and Python each hold several copies of a batch.

    Spark only exposes this as a session config, so it affects every job started while the context is active.
    When contexts overlap, the last one to exit restores the original value.
    """
    with _SETTING_LOCK:
        originals = _ORIGINAL_SETTINGS.setdefault(spark, [])
        originals.append(
            originals[0] if originals else spark.conf.get(_ARROW_BATCH_BYTES_KEY)
        )
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            original = originals.pop()
            if not originals:
                spark.conf.set(_ARROW_BATCH_BYTES_KEY, original)
                del _ORIGINAL_SETTINGS[spark]


def pin_text_results(df: DataFrame) -> DataFrame:
    """Checkpoint the output of a Python text transformation using small Arrow batches."""
    with small_batches(df.sparkSession):
        return checkpoint(df)


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS, because Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of `text`. An oversized text is yielded intact in its own slice."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to slices of the non-null `text` column, replacing it with the columns in `output_ddl`.

    Columns listed in `beside` are passed to `func` as extra arguments and retained in the output.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_bytes):
            output_columns = func(*batch.select(["text", *beside]).columns)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *output_columns], names
            )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: tab through carriage return, and space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert each text to its Unicode code points."""
    joined = Ragged.from_bytes(texts).values.tobytes().decode()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


class Words(NamedTuple):
    """Dictionary-encoded texts: a vocabulary of distinct words, and each text as indices into it."""

    vocabulary: pa.StringArray
    ids: Ragged

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.ids.values, minlength=len(self.vocabulary))

    def respell(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary word with the zero or more words in its `replacements` entry."""
        replacement_words = split_words(replacements)
        return Words(
            replacement_words.vocabulary, self.ids.expand(replacement_words.ids)
        )


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing ASCII letters."""
    data, offsets = Ragged.from_bytes(texts)
    is_word_byte = ~is_space(data)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_start = is_word_byte & follows_boundary[:-1]

    word_bytes = data[is_word_byte]
    words = (
        Ragged(
            word_bytes,
            np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes)),
        )
        .to_bytes()
        .view(pa.string())
    )
    encoded = pc.dictionary_encode(pc.ascii_lower(words) if lower else words)
    ids = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary,
        Ragged(ids, np.searchsorted(np.flatnonzero(is_start), offsets)),
    )
