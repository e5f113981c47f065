"""Portfolio KPIs over sliding event-time windows, with bounded streaming state.

The first stream scores incoming rows, classifies them as on-time or late, and stages them in load order. The second
aggregates on-time rows per window with a watermark, so Spark evicts a window's state once it closes. Processing in load
order ensures that no on-time row falls behind the watermark and is dropped. Late rows bypass the state store and are
only counted in the output table.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.errors import IntegrityError
from lendgauge.functions.numbers import total
from lendgauge.functions.syntax import case_when, literal, is_in
from lendgauge.models.risk_model import RiskModel
from lendgauge.models.saved import load_model_and_records
from lendgauge.operators.cleaning import clean
from lendgauge.operators.features import add_features
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.ordering import get_last_per_key
from lendgauge.schema import EXPOSURE, OPERATING_THRESHOLD, SCORE, TARGET
from lendgauge.sources.keyed_table import KeyedTable
from lendgauge.sources.store import Store
from lendgauge.sources.tables import read_loan_book_stream
from lendgauge.streaming.ordered import OrderedInbox
from lendgauge.streaming.runner import QUARANTINE_TABLE, catch_up

JOB_NAME = "rolling_kpi_stream"
BATCHES_PER_DELIVERY = 4

# Times are microseconds since this Monday, so they need no time zone and never precede Spark's initial watermark.
_EPOCH_DATE = "0001-01-01"
_MICROS_PER_DAY = 86_400 * 10**6

_LATE_COLUMNS = ("late", "delivered_after_close")
_LANDING_SCHEMA = (
    "reported bigint, late boolean, is_default boolean, amount double, score double"
)
_WINDOW_AGGREGATES = {
    "row_count": "count(*)",
    "default_count": "count_if(is_default)",
    "amount_missing_count": "count_if(amount IS NULL)",
    "total_exposure": total("amount"),
}


def _to_micros(timestamp: str) -> str:
    return f"bigint(cast({timestamp} - TIMESTAMP_NTZ'{_EPOCH_DATE}' AS decimal(20, 6)) * 1000000)"


@dataclass(frozen=True)
class Windows:
    """Sliding window settings, aligned to a Monday. `lateness_days` is the allowed lag from event time to load time."""

    length_days: int = 28
    slide_days: int = 7
    lateness_days: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.slide_days <= self.length_days or self.lateness_days < 0:
            raise ValueError(
                "The slide must be from one day to the window's length, and the lateness not negative."
            )

    def of(self, event_time: str) -> Column:
        """Return a column that assigns each row to its sliding windows."""
        return F.window(
            event_time, f"{self.length_days} days", f"{self.slide_days} days"
        )

    def closed_until(self, max_event_time: int) -> int:
        """Return the end of the last closed window, given the maximum event time of the on-time rows."""
        watermark = max_event_time - self.lateness_days * _MICROS_PER_DAY
        return watermark - (watermark - self.length_days * _MICROS_PER_DAY) % (
            self.slide_days * _MICROS_PER_DAY
        )


FOUR_WEEK_WINDOWS = Windows()


class RollingKpis:
    """Manages the ingestion stream, aggregation stream and window table for one output directory."""

    def __init__(
        self,
        store: Store,
        windows: Windows = FOUR_WEEK_WINDOWS,
        threshold: float = OPERATING_THRESHOLD,
    ):
        self._store = store
        self._intake = store.of(f"{store.job}_intake")
        self._inbox = OrderedInbox(self._intake, _LANDING_SCHEMA)
        self._windows = windows
        self._threshold = threshold
        self.table = KeyedTable(store, "windows", ["window_start"])

    def _fix_settings(self) -> None:
        """Save the settings on the first run and reject changes, which would invalidate stored aggregates and state."""
        settings = asdict(self._windows) | {"threshold": self._threshold}
        if (saved_settings := self._store.find_json("settings")) is None:
            self._store.write_json("settings", settings)
        elif saved_settings != settings:
            raise IntegrityError(
                f"The stream in {self._store.path()} runs with {saved_settings}. Use another folder."
            )

    def _land(
        self, batch_df: DataFrame, delivery_id: int, model: RiskModel, batches: int
    ) -> None:
        """Quarantine late and invalid rows, then score on-time and late rows and stage them for the inbox."""
        if self._inbox.has_received(delivery_id):
            return
        max_event_time = self._intake.find_json(f"latest_report/{delivery_id - 1}") or 0
        reported_micros = _to_micros("reported_at")
        loaded_micros = _to_micros("loaded_at")
        quarantine_rules = {
            "no_event_time": "reported_at IS NULL",
            "no_load_time": "loaded_at IS NULL",
            "reported_after_load": "reported_at > loaded_at",
            "late": f"{loaded_micros} - {reported_micros} > {self._windows.lateness_days * _MICROS_PER_DAY}",
            "delivered_after_close": f"{reported_micros} < {self._windows.closed_until(max_event_time)}",
        }
        classified_df = with_columns(batch_df, reason=case_when(quarantine_rules))
        percentiles = ", ".join(literal(i / batches) for i in range(1, batches + 1))
        max_event_time, boundaries = aggregate_by(
            classified_df,
            latest=f"greatest(max({reported_micros}) FILTER (WHERE reason IS NULL), {max_event_time}L)",
            cuts=f"coalesce(approx_percentile({loaded_micros}, array({percentiles}), 100), array())",
        ).first()
        self._intake.write_json(f"latest_report/{delivery_id}", max_event_time)
        self._store.write(
            f"{QUARANTINE_TABLE}/delivery={delivery_id}",
            classified_df.filter("reason IS NOT NULL"),
        )

        scored_df = model.score(
            add_features(
                clean(
                    classified_df.filter(
                        f"reason IS NULL OR {is_in('reason', _LATE_COLUMNS)}"
                    )
                )
            )
        )
        derived_columns = {
            "late": "reason IS NOT NULL",
            "is_default": f"{TARGET} <=> 1",
            "amount": f"double({EXPOSURE})",
        }
        landing_df = select_columns(
            scored_df,
            reported=reported_micros,
            loaded=loaded_micros,
            **derived_columns,
            score=SCORE,
        )
        self._inbox.receive(delivery_id, landing_df, "loaded", boundaries[:-1])

    def _changes(self, landing_df: DataFrame) -> DataFrame:
        """Emit running aggregates for windows with new on-time rows in a batch, plus one row per late row and window."""
        events_df = with_columns(landing_df, event_time="timestamp_micros(reported)")
        agg_exprs = _WINDOW_AGGREGATES | {
            "review_rate": f"avg(int(score >= {literal(self._threshold)}))",
            "average_score": "avg(score)",
            "latest_report": "max(reported)",
        }
        on_time_df = events_df.filter("NOT late").withWatermark(
            "event_time", f"{self._windows.lateness_days} days"
        )
        aggregated_df = on_time_df.groupBy(self._windows.of("event_time")).agg(
            *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
        )
        late_df = events_df.filter("late").select(self._windows.of("event_time"))
        start_expr = f"date_add(DATE'{_EPOCH_DATE}', int(unix_micros(window.start) DIV {_MICROS_PER_DAY}))"
        return stack(
            [
                select_columns(aggregated_df, *agg_exprs, window_start=start_expr),
                select_columns(late_df, window_start=start_expr, late_count="1L"),
            ]
        )

    def _update_table(self, changes_df: DataFrame, batch_id: int) -> None:
        def merge_window_updates(*dfs: DataFrame) -> DataFrame:
            """Keep each window's latest aggregates (those with the highest `row_count`) and sum its late counts."""
            return get_last_per_key(
                stack(dfs),
                ["window_start"],
                "row_count",
                late_count=total("late_count"),
            )

        if batch_id > self.table.manifest().notes.get("batch", -1):
            self.table.upsert(
                merge_window_updates(changes_df.fillna(0, list(_WINDOW_AGGREGATES))),
                merge_window_updates,
                batch=batch_id,
            )
        else:
            # This replayed batch is already in the table, but the state store commits only once all rows are computed.
            changes_df.write.save(format="noop", mode="append")

    def catch_up(
        self,
        stream_df: DataFrame,
        model: RiskModel,
        batches: int = BATCHES_PER_DELIVERY,
    ) -> None:
        """Ingest new loan book rows as one delivery and upsert it into the table in `batches` micro-batches."""
        self._fix_settings()
        catch_up(
            stream_df,
            lambda batch_df, delivery_id: self._land(
                batch_df, delivery_id, model, batches
            ),
            self._intake,
        )
        self._inbox.feed(
            lambda landing_df: catch_up(
                self._changes(landing_df), self._update_table, self._store
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the KPIs of every non-empty window at a table version, defaulting to the latest."""
        stored_df = self.table.read(version)
        if stored_df is None:
            stored_df = self._changes(
                self._store.spark.createDataFrame([], _LANDING_SCHEMA)
            )
        (max_event_time,) = aggregate_by(
            stored_df, latest="coalesce(max(latest_report), 0)"
        ).first()
        last_closed_end = f"date_add(DATE'{_EPOCH_DATE}', {self._windows.closed_until(max_event_time) // _MICROS_PER_DAY})"
        windows_df = with_columns(
            stored_df, window_end=f"date_add(window_start, {self._windows.length_days})"
        )
        count_columns = (
            "row_count",
            "late_count",
            "default_count",
            "amount_missing_count",
        )
        columns = (
            "window_start",
            "window_end",
            *count_columns,
            "total_exposure",
            "review_rate",
            "average_score",
        )
        return select_columns(
            windows_df, *columns, is_closed=f"window_end <= {last_closed_end}"
        )


def stream_rolling_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = FOUR_WEEK_WINDOWS,
    threshold: float = OPERATING_THRESHOLD,
    batches: int = BATCHES_PER_DELIVERY,
) -> DataFrame:
    """Update default, exposure and review workload KPIs over sliding windows (four weeks by default), closing old ones.

    A row whose load lag exceeds the allowed lateness is late: it adds to `late_count` in its windows, open or closed,
    and is excluded from all other metrics. The same applies to a row whose file arrives after later loads have closed
    one of its windows. Late rows and rows without a valid event time are quarantined with a reason code.
    """
    kpis = RollingKpis(Store(spark, output_dir, JOB_NAME), windows, threshold)
    model, _ = load_model_and_records(spark, data_dir)
    kpis.catch_up(read_loan_book_stream(spark, data_dir), model, batches)
    return kpis.read()
