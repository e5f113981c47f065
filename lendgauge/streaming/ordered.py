"""Feed rows to a stream in a given order, regardless of their storage order.

A watermark drops rows that arrive too long after newer ones, and a single input file may span years. Each delivery is
therefore range-partitioned on the ordering expression, and the partitions are moved into an inbox one at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lendgauge.errors import IntegrityError
from lendgauge.functions.numbers import bucketize
from lendgauge.functions.syntax import array_of, literal
from lendgauge.operators.frames import with_columns
from lendgauge.sources import files
from lendgauge.sources.store import Store


class OrderedInbox:
    """A stream's source directory and the partitions staged for it. A partition may contain any number of files."""

    def __init__(self, store: Store, schema: str):
        self._store = store
        self._schema = schema

    def has_received(self, delivery_id: int) -> bool:
        """Return whether all partitions of a delivery have been staged."""
        return self._store.has(f"waiting/{delivery_id:010d}")

    def receive(
        self,
        delivery_id: int,
        df: DataFrame,
        order_expr: str,
        boundaries: Sequence[int],
    ) -> None:
        """Stage a delivery, range-partitioned on `order_expr`. `boundaries` are ascending, inclusive upper bounds."""
        partition_expr = f"format_string('%05d', {bucketize(order_expr, array_of(map(literal, boundaries)), len(boundaries))})"
        with_columns(df, part=partition_expr).write.parquet(
            self._store.path(f"waiting/{delivery_id:010d}"), "overwrite", "part"
        )

    def feed(self, run_stream: Callable[[DataFrame], None]) -> None:
        """Move staged partitions into the inbox one at a time, calling `run_stream` on the inbox stream after each.

        The stream also runs if nothing is staged, to finish any partition moved just before an interruption.
        """
        spark = self._store.spark
        staging_dir = self._store.path("waiting")
        stream_df = spark.readStream.schema(self._schema).parquet(
            self._store.path("inbox/*")
        )
        deliveries = files.list_names(spark, staging_dir)
        partitions = [
            (name, partition)
            for name in deliveries
            for partition in files.list_names(spark, f"{staging_dir}/{name}")
        ]
        for delivery, partition in partitions:
            inbox_path = self._store.path(
                f"inbox/{delivery}-{partition.removeprefix('part=')}"
            )
            if not files.move_if_absent(
                spark, f"{staging_dir}/{delivery}/{partition}", inbox_path
            ):
                raise IntegrityError(
                    f"{inbox_path} could not be created. Is the stream running twice?"
                )
            run_stream(stream_df)
        if not partitions:
            run_stream(stream_df)
