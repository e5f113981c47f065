"""Streaming checksums of id lists that may be too large to collect."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lendgauge.operators.frames import with_columns, aggregate_by

# Ids that differ only in this many low-order bits belong to the same chunk.
_CHUNK_BITS = 14
_ROW_BATCH_SIZE = 10_000


def sha256_of_ids(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Compute the `sha256` of each group's distinct ids, sorted in ascending order and joined by commas.

    Bounded chunks of each list are serialized in parallel. SHA-256 is sequential, so the chunks are then streamed in
    order through one hasher per group.
    """
    chunked_ids = with_columns(
        df.where(f"{id_column} IS NOT NULL"),
        piece=f"shiftright({id_column}, {_CHUNK_BITS})",
    )
    chunks = aggregate_by(
        chunked_ids,
        [*keys, "piece"],
        text=f"array_join(sort_array(collect_set({id_column})), ',')",
    )
    sorted_chunks = (
        chunks.repartition(*keys).sortWithinPartitions(*keys, "piece").drop("piece")
    )
    schema = sorted_chunks.withColumnRenamed("text", "sha256").schema
    arrow_schema = to_arrow_schema(schema)

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        for group_key, group_records in groupby(
            records, lambda record: {key: record[key] for key in keys}
        ):
            hasher = hashlib.sha256(next(group_records)["text"].encode())
            for record in group_records:
                hasher.update(f",{record['text']}".encode())
            yield group_key | {"sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(compute_checksums(batches), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return sorted_chunks.mapInArrow(hash_partition, schema)
