"""Document conventions shared by all operators, and helpers for joining results back to the input rows.

A document is a row with `doc_id` and `text` columns. Ids may be null or duplicated, so the join key is the id plus
a hash of the text, called `version`. Rows with the same key are treated as the same document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators.frames import select_columns
from lendgauge.operators.joins import LookupTable

SEED = 42
DOCUMENT_KEY = ("doc_id", "version")

# Normalized text used by every operator: null becomes empty, and invalid UTF-8 becomes the replacement character.
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
VERSION_EXPR = "xxhash64(text)"
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Sort documents by id, nulls last.
DOCUMENT_ORDER = "doc_id IS NULL AS anonymous, doc_id, version"

# The broadcast limit is lower than elsewhere because executors also need memory for text batches and Python workers.
BROADCAST_BYTES_KEY = "spark.lendgauge.corpus.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def build_lookup(df: DataFrame, keys: Sequence[str]) -> LookupTable:
    """Build a lookup table from rows with unique join keys. It is broadcast only if it fits the session's limit."""
    return LookupTable(df, keys, get_broadcast_limit(df.sparkSession))


def seeded_uniform(seed: int) -> str:
    """Return SQL for a uniform random number in the open interval (0, 1), determined by the seed and document key."""
    return f"((shiftrightunsigned(xxhash64({seed}L, doc_id, version), 12) + 0.5D) / {2**52}L)"


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results with one row per document. The input columns are nested in `row` to avoid name collisions."""
    keyed_documents = select_columns(
        documents, "doc_id", version=VERSION_EXPR, row="struct(*)"
    )
    return build_lookup(results, DOCUMENT_KEY).join_even(keyed_documents, how)
