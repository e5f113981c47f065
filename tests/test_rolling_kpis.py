"""Tests for the sliding-window stream: bounded state, finalised windows and no data loss."""

import shutil
from datetime import date, datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lendgauge.errors import IntegrityError
from lendgauge.sources.store import Store
from lendgauge.streaming.rolling import (
    JOB_NAME,
    RollingKpis,
    Windows,
    stream_rolling_kpis,
)
from tests.support import (
    assert_matches_sql_definition,
    make_loan_book,
    connect_duckdb,
    index_by_key,
    undo_last_commits,
)

pytestmark = pytest.mark.background


def make_inbox_with_model(source_dir, base_dir):
    (base_dir / "inbox/loan_book.parquet").mkdir(parents=True)
    shutil.copyfile(
        f"{source_dir}/tree_nodes.parquet", base_dir / "inbox/tree_nodes.parquet"
    )
    return str(base_dir / "inbox"), str(base_dir / "output")


def test_state_is_bounded_and_rows_are_counted_exactly_once_after_restart(
    spark, small_dir, tmp_path
):
    inbox, output = make_inbox_with_model(small_dir, tmp_path)
    book = pq.read_table(f"{small_dir}/loan_book.parquet")
    is_early = pc.field("loaded_at") < datetime(2024, 7, 1)

    def count_windows_in_state():
        return spark.read.load(
            f"{output}/{JOB_NAME}/progress/results", "statestore"
        ).count()

    pq.write_table(book.filter(is_early), f"{inbox}/loan_book.parquet/early.parquet")
    initial_windows = index_by_key(
        stream_rolling_kpis(spark, inbox, output, batches=2), "window_start"
    )
    assert count_windows_in_state() <= 5 and len(initial_windows) > 25
    # The last micro-batch only evicts state, so also roll back the previous one, which contains data.
    undo_last_commits(tmp_path / "output")
    undo_last_commits(tmp_path / "output")

    pq.write_table(book.filter(~is_early), f"{inbox}/loan_book.parquet/late.parquet")
    result = stream_rolling_kpis(spark, inbox, output, batches=2)
    assert_matches_sql_definition(result, small_dir, "stream_rolling_kpis")
    final_windows = index_by_key(result, "window_start")
    assert count_windows_in_state() <= 5 and len(final_windows) > 100
    for start, window in initial_windows.items():
        if window.is_closed:
            assert final_windows[start].asDict() | {
                "late_count": 0
            } == window.asDict() | {"late_count": 0}
    on_time_condition = (
        "reported_at <= loaded_at AND loaded_at <= reported_at + INTERVAL 7 DAY"
    )
    expected_quarantined = connect_duckdb(small_dir).sql(
        f"FROM loan_book WHERE ({on_time_condition}) IS NOT TRUE"
    )
    assert spark.read.parquet(f"{output}/{JOB_NAME}/quarantine").count() == len(
        expected_quarantined
    )


def test_window_boundaries_allowed_lateness_and_arrival_after_close(
    spark, small_dir, tmp_path
):
    inbox, output = make_inbox_with_model(small_dir, tmp_path)
    window_spec = Windows(14, 7, 2)
    monday = datetime(2025, 3, 3)
    epsilon = timedelta(microseconds=1)

    def ingest_events(*timestamps):
        records = [
            {
                "reported_at": event_ts,
                "loaded_at": load_ts,
                "amount": 10.0,
                "defaulter": 1,
            }
            for event_ts, load_ts in timestamps
        ]
        make_loan_book(spark, records).coalesce(1).write.parquet(
            f"{inbox}/loan_book.parquet", mode="append"
        )
        result = stream_rolling_kpis(spark, inbox, output, window_spec, batches=1)
        return {
            row.window_start: (row.row_count, row.late_count, row.is_closed)
            for row in result.collect()
        }

    def add_days(days):
        return monday + timedelta(days)

    assert ingest_events() == {}
    pre_epoch = datetime(1900, 1, 1)
    first_batch = [
        (monday, add_days(2)),
        (monday - epsilon, add_days(2)),
        (add_days(9), add_days(9)),
        (pre_epoch, pre_epoch),
    ]
    expected = {
        date(1899, 12, 25): (1, 0, True),
        date(1900, 1, 1): (1, 0, True),
        date(2025, 2, 17): (0, 1, True),
    }
    expected |= {
        date(2025, 2, 24): (1, 1, True),
        date(2025, 3, 3): (2, 0, False),
        date(2025, 3, 10): (1, 0, False),
    }
    assert (
        ingest_events(*first_batch, (None, monday), (monday + epsilon, monday))
        == expected
    )

    expected |= {
        date(2025, 2, 24): (1, 2, True),
        date(2025, 3, 3): (3, 1, False),
        date(2025, 3, 10): (2, 0, False),
    }
    assert (
        ingest_events((add_days(7) - epsilon, add_days(7)), (add_days(7), add_days(7)))
        == expected
    )
    reasons = sorted(
        row.reason
        for row in spark.read.parquet(f"{output}/{JOB_NAME}/quarantine").collect()
    )
    assert reasons == [
        "delivered_after_close",
        "late",
        "no_event_time",
        "reported_after_load",
    ]
    first_version = index_by_key(
        RollingKpis(Store(spark, output, JOB_NAME), window_spec).read(1), "window_start"
    )
    assert first_version[date(2025, 2, 17)][1:9] == (
        date(2025, 3, 3),
        0,
        1,
        0,
        0,
        0.0,
        None,
        None,
    )
    with pytest.raises(IntegrityError, match="another folder"):
        stream_rolling_kpis(spark, inbox, output)


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError, match="slide"):
        Windows(length_days=7, slide_days=14)
