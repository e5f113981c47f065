"""Streaming jobs over the loan book."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.numbers import percent
from lendgauge.functions.syntax import case_when, literal, month_start
from lendgauge.functions.text import segment_label
from lendgauge.models.saved import load_model_and_records
from lendgauge.operators.cleaning import clean
from lendgauge.operators.drift import IS_TRAIN
from lendgauge.operators.features import add_features
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    stack,
    aggregate_by,
    explode_variants,
)
from lendgauge.operators.limits import MISSINGNESS_BREACH, MISSINGNESS_WARNING
from lendgauge.operators.ordering import get_last_per_key
from lendgauge.operators.outcomes import HAS_RECORD_KEY
from lendgauge.operators.portfolio import headline_figures
from lendgauge.schema import OPERATING_THRESHOLD, RECORD_KEY, ROW_ID, SCORE
from lendgauge.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from lendgauge.sources.store import Store
from lendgauge.sources.tables import cleaned_book, read_loan_book_stream
from lendgauge.streaming.runner import catch_up
from lendgauge.streaming.state import update_running_totals, track_key_history

_PRODUCT_METRICS = (
    "row_count",
    "default_count",
    "default_rate_pct",
    "amount_missing_count",
    "total_exposure",
    "defaulted_exposure",
    "average_interest_rate",
)
_LOAD_ORDER = f"loaded_at, {ROW_ID}"


def stream_portfolio_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly default and exposure KPIs per product. Rows without event time are quarantined."""
    store = Store(spark, output_dir, "portfolio_kpi_stream")
    stream_df = read_loan_book_stream(spark, data_dir, files_per_batch)
    valid_df = clean(stream_df.filter("reported_at IS NOT NULL"))
    group_exprs = {
        "report_month": month_start("reported_at"),
        "loan_category": segment_label("loan_category"),
    }
    kpis_df = aggregate_by(
        with_columns(valid_df, **group_exprs),
        list(group_exprs),
        **{name: headline_figures()[name] for name in _PRODUCT_METRICS},
    )

    def publish_kpis(batch_df: DataFrame, _batch_id: int) -> None:
        store.publish("kpis", batch_df)

    catch_up(
        kpis_df,
        publish_kpis,
        store,
        stream_df.filter("reported_at IS NULL"),
        output_mode="complete",
    )
    return store.published("kpis")


def _get_baseline_missing_pct(
    spark: SparkSession, data_dir: str, store: Store
) -> float | None:
    """Return the percentage of training rows with a missing amount, computed and saved on the stream's first run."""
    if (baseline := store.find_json("baseline")) is None:
        train_df = cleaned_book(spark, data_dir).filter(IS_TRAIN)
        baseline = (
            aggregate_by(
                train_df, missing_pct=headline_figures()["amount_missing_rate_pct"]
            )
            .first()
            .asDict()
        )
        store.write_json("baseline", baseline)
    return baseline["missing_pct"]


def _compute_refresh_checks(
    daily_totals_df: DataFrame, baseline_pct: float | None
) -> DataFrame:
    status_conditions = {
        "not_available": "coalesce(baseline_missing_pct, 0) = 0",
        "breach": f"amount_missing_pct >= {literal(MISSINGNESS_BREACH)} * baseline_missing_pct",
        "warning": f"amount_missing_pct >= {literal(MISSINGNESS_WARNING)} * baseline_missing_pct",
    }
    return select_columns(
        daily_totals_df,
        "load_date",
        "row_count",
        "null_key_count",
        repeated_key_count="row_count - null_key_count - coalesce(first_seen, 0)",
        amount_missing_pct=percent("missing_amounts", "row_count"),
        baseline_missing_pct=f"double({literal(baseline_pct)})",
        missingness_status=case_when(status_conditions, "within_limit"),
    )


def stream_refresh_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Check each nightly load for null keys, duplicate keys, and an increased rate of missing amounts.

    A key counts as first seen on its earliest load date. If an earlier load arrives late, the count moves to that date.
    """
    store = Store(spark, output_dir, "refresh_check_stream")
    baseline_pct = _get_baseline_missing_pct(spark, data_dir, store)
    stream_df = with_columns(
        clean(read_loan_book_stream(spark, data_dir, files_per_batch)),
        load_date="date(loaded_at)",
    )
    key_history_df = track_key_history(
        stream_df.filter(HAS_RECORD_KEY).select(*RECORD_KEY, "load_date"), RECORD_KEY
    )
    first_seen_deltas = [
        {"load_date": "array_min(known.load_date)", "first_seen": "1"},
        {"load_date": "array_min(earlier.load_date)", "first_seen": "-1"},
    ]
    counts_df = select_columns(
        stream_df,
        "load_date",
        row_count="1",
        null_key_count=f"int(NOT ({HAS_RECORD_KEY}))",
        missing_amounts="int(amount IS NULL)",
    )

    def publish_checks(changes_df: DataFrame, batch_id: int) -> None:
        store.publish(
            "checks",
            _compute_refresh_checks(
                update_running_totals(store, batch_id, changes_df, ["load_date"]),
                baseline_pct,
            ),
        )

    catch_up(
        stack(
            [
                counts_df,
                explode_variants(key_history_df, first_seen_deltas).filter(
                    "load_date IS NOT NULL"
                ),
            ]
        ),
        publish_checks,
        store,
    )
    return store.published("checks")


def get_review_queue(store: Store) -> KeyedTable:
    """Return the review queue table, which is updated after every micro-batch."""
    return KeyedTable(store, "queue", RECORD_KEY)


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Score incoming records with the saved model and maintain a review queue with one entry per record.

    A reloaded record updates or deletes its entry. Rows without a record key are quarantined.
    """
    store = Store(spark, output_dir, "review_queue_stream")
    stream_df = read_loan_book_stream(spark, data_dir, files_per_batch)
    model, _ = load_model_and_records(spark, data_dir)
    scored_df = model.score(add_features(clean(stream_df.filter(HAS_RECORD_KEY))))
    entries_df = select_columns(
        scored_df,
        *RECORD_KEY,
        ROW_ID,
        "loaded_at",
        SCORE,
        "amount",
        queued=f"{SCORE} >= {literal(threshold)}",
    )
    latest_df = get_last_per_key(
        entries_df, RECORD_KEY, _LOAD_ORDER, ever_queued="bool_or(queued)"
    )
    queue = get_review_queue(store)

    def update_queue(changes_df: DataFrame, _batch_id: int) -> None:
        queue.apply(
            with_columns(changes_df, **{TOMBSTONE_COLUMN: "NOT queued"}).drop("queued")
        )

    missing_key_df = stream_df.filter(f"NOT ({HAS_RECORD_KEY})")
    catch_up(
        latest_df.filter("ever_queued").drop("ever_queued"),
        update_queue,
        store,
        missing_key_df,
    )
    return queue.read()
