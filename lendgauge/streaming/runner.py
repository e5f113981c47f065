"""Run a job's streaming queries until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lendgauge.sources.store import Store

QUARANTINE_TABLE = "quarantine"


def catch_up(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    quarantine_df: DataFrame | None = None,
    output_mode: str = "update",
) -> None:
    """Pass each new micro-batch to `process_batch`, and append new rows of `quarantine_df` to the quarantine table.

    After a restart, an unfinished batch is replayed with the same batch ID, so `process_batch` must be idempotent.
    """
    writers = {
        "results": stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
    }
    if quarantine_df is not None:
        writers[QUARANTINE_TABLE] = quarantine_df.writeStream.format("parquet").option(
            "path", store.path(QUARANTINE_TABLE)
        )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=store.path(f"progress/{name}")
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
