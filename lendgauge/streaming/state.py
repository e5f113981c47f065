"""Stateful streaming helpers for deduplication, per-key history and running totals.

Per-record and per-score state is kept in Spark's state store, so a micro-batch accesses only its own keys. It is
maintained by update-mode aggregations, so rows are partially aggregated before the shuffle and hot keys do not cause
skew. Rows are tagged with the batch timestamp, which Spark reuses when it replays a batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import column_list, quoted
from lendgauge.operators.frames import with_columns, stack, aggregate_by
from lendgauge.sources.store import Store

_BATCH_TIMESTAMP = "current_timestamp()"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    seen = aggregate_by(
        with_columns(df, _batch=_BATCH_TIMESTAMP),
        df.columns,
        _again="min(_batch) != max(_batch)",
    )
    return seen.filter("NOT _again").drop("_again")


def track_key_history(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key in a batch, collect its distinct rows so far (`known`) and those from previous batches (`earlier`).

    The number of distinct rows per key in each batch must be bounded.
    """
    value_columns = column_list(name for name in df.columns if name not in keys)
    history = aggregate_by(
        with_columns(df, _batch=_BATCH_TIMESTAMP),
        keys,
        known=f"collect_set(struct({value_columns}, _batch))",
    )
    return with_columns(
        history, earlier=f"filter(known, entry -> entry._batch != {_BATCH_TIMESTAMP})"
    )


def update_running_totals(
    store: Store, batch_id: int, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's deltas to the running totals per key and return the updated totals.

    Writes alternate between two tables, so a replayed batch reads the same previous totals and is idempotent.
    """
    previous = [store.read(f"totals/{(batch_id - 1) % 2}")] if batch_id else []
    sum_exprs = {
        name: f"sum({quoted(name)})" for name in deltas.columns if name not in keys
    }
    return store.write(
        f"totals/{batch_id % 2}",
        aggregate_by(stack([*previous, deltas]), keys, **sum_exprs),
    )
