"""Month-end closes: immutable point-in-time snapshots of the loan book."""

import uuid
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import MissingInputError
from lendgauge.functions.syntax import is_in
from lendgauge.operators.closes import (
    CLOSE_MONTH,
    RECORD_STATE_COLUMNS,
    compute_cohort_metrics,
    get_monthly_changes,
    build_record_history,
)
from lendgauge.operators.frames import with_columns, stack
from lendgauge.operators.outcomes import HAS_RECORD_KEY, IS_VALID_UPDATE
from lendgauge.schema import RECORD_KEY
from lendgauge.session import checkpoint
from lendgauge.sources.keyed_table import KeyedTable
from lendgauge.sources.store import Store
from lendgauge.sources.tables import LOAN_BOOK, OUTCOME_UPDATES, read_table

JOB_NAME = "month_end"


class MonthEndClose(NamedTuple):
    """The record snapshot and cohort metrics for one month-end close."""

    month: date
    records: DataFrame
    cohorts: DataFrame


class CloseStore:
    """Reads and publishes the month-end closes in an output directory.

    Each close is one version of a keyed table and stores only the changed records. The same commit records the
    version and cohort table of every close to date, so records and cohorts are published atomically.
    """

    def __init__(self, store: Store):
        self._store = store
        self._records = KeyedTable(store, "records", RECORD_KEY)

    def months(self) -> list[date]:
        """Return the first day of each closed month, in chronological order."""
        return [date.fromisoformat(month) for month in self._records.manifest().notes]

    def _cohorts(self, closes: Mapping[str, dict]) -> DataFrame:
        """Read the cohorts for `closes`, filtering out unpublished months that an interrupted run may have written."""
        months_by_table = defaultdict(list)
        for month, close in closes.items():
            months_by_table[close["cohorts"]].append(month)
        return stack(
            self._store.read(table).filter(is_in(f"string({CLOSE_MONTH})", months))
            for table, months in months_by_table.items()
        )

    def read(self, month: date | None = None) -> MonthEndClose:
        """Read the published close for `month`, defaulting to the latest."""
        closes = self._records.manifest().notes
        month_key = month.isoformat() if month else max(closes, default=None)
        if month_key not in closes:
            raise MissingInputError(
                f"No such close is published in {self._store.path()}. Found: {list(closes)}."
            )
        records = self._records.read(closes[month_key]["version"])
        return MonthEndClose(
            date.fromisoformat(month_key),
            records,
            self._cohorts({month_key: closes[month_key]}),
        )

    def publish(self, monthly_changes: DataFrame) -> DataFrame:
        """Publish the months from `get_monthly_changes` after the latest close and return the cohorts of all closes."""
        manifest = self._records.manifest()
        closes = manifest.notes
        last_closed = max(closes, default="")
        pending_months = sorted(
            month
            for (month,) in monthly_changes.select(CLOSE_MONTH).distinct().collect()
            if month.isoformat() > last_closed
        )
        if not pending_months:
            return (
                self._cohorts(closes)
                if closes
                else compute_cohort_metrics(
                    build_record_history(monthly_changes, date.min), []
                )
            )

        opening_snapshot = (
            with_columns(
                self._records.read(manifest.version),
                **{CLOSE_MONTH: f"DATE'{last_closed}'"},
            )
            if closes
            else None
        )
        history = checkpoint(
            build_record_history(monthly_changes, pending_months[0], opening_snapshot)
        )
        cohort_table = f"cohorts/{uuid.uuid4().hex}"
        self._store.write(cohort_table, compute_cohort_metrics(history, pending_months))
        notes_by_month = {}
        for version, month in enumerate(
            map(date.isoformat, pending_months), manifest.version + 1
        ):
            notes_by_month[month] = closes = closes | {
                month: {"version": version, "cohorts": cohort_table}
            }
        changes = history.filter(history[CLOSE_MONTH] >= pending_months[0]).select(
            *RECORD_KEY, *RECORD_STATE_COLUMNS, CLOSE_MONTH
        )
        self._records.apply_in_steps(changes, CLOSE_MONTH, notes_by_month)
        return self._cohorts(closes)


def close_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish month-end snapshots of the loan book and return each reporting month's default rate as it matures.

    A close includes data loaded or observed up to its month. Published closes are immutable: a rerun resumes from the
    first unpublished month, which also picks up late-arriving data. Use `CloseStore` to read them.
    """
    store = Store(spark, output_dir, JOB_NAME)
    book, updates = (
        read_table(spark, data_dir, name) for name in (LOAN_BOOK, OUTCOME_UPDATES)
    )
    with store.within("quarantine").draft() as quarantine:
        quarantine.write_all(
            unkeyed_rows=lambda: book.filter(f"NOT ({HAS_RECORD_KEY})"),
            invalid_updates=lambda: updates.filter(f"NOT ({IS_VALID_UPDATE})"),
        )
    return CloseStore(store).publish(checkpoint(get_monthly_changes(book, updates)))
