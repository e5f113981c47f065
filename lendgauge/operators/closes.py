"""Point-in-time history of the loan book, represented as changes between month-end closes.

All closes are computed in a single pass. Loads and outcome reports are first deduplicated to one row per record and
month, so a record's history is bounded by the number of months, however often it was loaded or reported.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendgauge.functions.numbers import has_valid_label, total
from lendgauge.functions.syntax import array_of, column_list, month_start, over
from lendgauge.operators.cleaning import clean
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.outcomes import HAS_RECORD_KEY, IS_VALID_UPDATE
from lendgauge.schema import EXPOSURE, RECORD_KEY, ROW_ID, TARGET

CLOSE_MONTH = "close_month"
COHORT_MONTH = "cohort_month"
RECORD_STATE_COLUMNS = ("reported_at", EXPOSURE, TARGET)


def _month_literal(month: date) -> str:
    return f"DATE'{month.isoformat()}'"


def get_monthly_changes(loan_book: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each record's latest `load` and `report` for every month in which it was loaded or reported."""
    load_struct = f"struct(loaded_at, {ROW_ID}, {column_list(RECORD_STATE_COLUMNS)})"
    loads = select_columns(
        clean(loan_book.filter(HAS_RECORD_KEY)),
        *RECORD_KEY,
        **{CLOSE_MONTH: month_start("loaded_at")},
        load=load_struct,
    )
    report_struct = f"struct(observed_at, update_id, {TARGET})"
    reports = select_columns(
        updates.filter(IS_VALID_UPDATE),
        *RECORD_KEY,
        **{CLOSE_MONTH: month_start("observed_at")},
        report=report_struct,
    )
    return aggregate_by(
        stack([loads, reports]),
        [*RECORD_KEY, CLOSE_MONTH],
        load="max(load)",
        report="max(report)",
    )


def build_record_history(
    changes: DataFrame, first_close: date, opening_snapshot: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from `first_close` onwards, with each record version valid until `replaced_at`.

    `opening_snapshot` holds the records of the previous close, dated with that close's month. They are included in the
    history, and late-arriving changes missing from them take effect at `first_close`, regardless of age.
    `was_default` indicates whether the previous version was labelled as a default.
    """
    record_window = (
        f"OVER (PARTITION BY {column_list(RECORD_KEY)} ORDER BY {CLOSE_MONTH})"
    )
    latest_exprs = {
        name: f"max({name}) {over(RECORD_KEY, CLOSE_MONTH)}"
        for name in ("load", "report")
    }
    forward_filled = with_columns(
        changes,
        **latest_exprs,
        outdated=f"lead({CLOSE_MONTH}) {record_window} <= {_month_literal(first_close)}",
    )
    states = select_columns(
        forward_filled.filter("load IS NOT NULL AND outdated IS NOT TRUE"),
        *RECORD_KEY,
        reported_at="load.reported_at",
        **{
            EXPOSURE: f"load.{EXPOSURE}",
            TARGET: f"coalesce(report.{TARGET}, load.{TARGET})",
        },
        **{CLOSE_MONTH: f"greatest({CLOSE_MONTH}, {_month_literal(first_close)})"},
    )
    state_struct = f"struct({column_list(RECORD_STATE_COLUMNS)})"
    flagged_states = with_columns(
        states if opening_snapshot is None else states.unionByName(opening_snapshot),
        unchanged=f"{state_struct} <=> lag({state_struct}) {record_window}",
        was_default=f"lag({TARGET}) {record_window} <=> 1",
    )
    return with_columns(
        flagged_states.filter("NOT unchanged").drop("unchanged"),
        replaced_at=f"lead({CLOSE_MONTH}) {record_window}",
    )


def compute_cohort_metrics(
    history: DataFrame, close_months: Sequence[date]
) -> DataFrame:
    """Compute record counts, default metrics, and new and withdrawn defaults per close and cohort month.

    Records are pre-aggregated by validity interval to avoid exploding each one into a row per close.
    """
    is_default = f"{TARGET} <=> 1"
    snapshot_aggs = {
        "record_count": "count(*)",
        "labelled_count": f"count_if({has_valid_label(TARGET)})",
        "default_count": f"count_if({is_default})",
        "defaulted_exposure": total(f"if({is_default}, {EXPOSURE}, NULL)"),
    }
    transition_aggs = {
        "new_defaults": f"count_if({is_default} AND NOT was_default)",
        "withdrawn_defaults": f"count_if(was_default AND NOT {is_default})",
    }
    cohort_history = with_columns(
        history.filter("reported_at IS NOT NULL"),
        **{COHORT_MONTH: month_start("reported_at")},
        since=CLOSE_MONTH,
    )
    intervals = aggregate_by(
        cohort_history,
        [COHORT_MONTH, "since", "replaced_at"],
        **snapshot_aggs,
        **transition_aggs,
    )
    months_array = f"cast({array_of(map(_month_literal, close_months))} AS array<date>)"
    active_month_expr = f"explode(filter({months_array}, month -> month >= since AND (month < replaced_at) IS NOT FALSE))"
    sum_aggs = {name: f"sum({name})" for name in snapshot_aggs} | {
        name: f"sum(if({CLOSE_MONTH} = since, {name}, 0))" for name in transition_aggs
    }
    return select_columns(
        aggregate_by(
            with_columns(intervals, **{CLOSE_MONTH: active_month_expr}),
            [CLOSE_MONTH, COHORT_MONTH],
            **sum_aggs,
        ),
        *(CLOSE_MONTH, COHORT_MONTH, "record_count", "labelled_count", "default_count"),
        realised_default_rate="try_divide(default_count, labelled_count)",
        **{name: name for name in ("defaulted_exposure", *transition_aggs)},
    )
