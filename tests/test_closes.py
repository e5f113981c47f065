"""Tests for month-end closes on a small synthetic loan book with hand-computed expected values."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lendgauge.errors import MissingInputError
from lendgauge.operators.frames import create_small_df
from lendgauge.plans.closes import JOB_NAME, CloseStore, close_months
from lendgauge.sources.store import Store
from tests.support import assert_matches_sql_definition, make_loan_book

pytestmark = pytest.mark.background

JANUARY, FEBRUARY, APRIL, MAY = (date(2025, month, 1) for month in (1, 2, 4, 5))


def make_date(month, day=10):
    return datetime(2025, month, day)


def load(user_id, reported, loaded, amount, label):
    return {
        "user_id": user_id,
        "reported_at": reported,
        "loaded_at": loaded,
        "amount": amount,
        "defaulter": label,
    }


LOADS = [
    load(1, make_date(1), make_date(1), 1e300, 1),
    load(2, make_date(1), make_date(1), 20.0, 0),
    load(3, make_date(1), make_date(1), 30.0, None),
    load(3, make_date(2), make_date(2), 31.0, 1),
    load(4, None, make_date(2), 40.0, 1),
    load(None, make_date(1), make_date(3), 50.0, 1),
    load(5, make_date(2), make_date(4), -1.0, 0),
]
# (user_id, label, observed_at). The last two have an invalid label and an unknown record key, respectively.
REPORTS = [
    (5, 1, make_date(1)),
    (2, 0, make_date(2)),
    (2, 1, make_date(2)),
    (1, 0, make_date(4)),
    (2, 7, make_date(3)),
    (9, 1, make_date(5)),
]
EXPECTED = [
    (JANUARY, JANUARY, 3, 2, 1, 0.5, 1e300, 1, 0),
    (FEBRUARY, JANUARY, 2, 2, 2, 1.0, 1e300, 1, 0),
    (FEBRUARY, FEBRUARY, 1, 1, 1, 1.0, 31.0, 1, 0),
    (APRIL, JANUARY, 2, 2, 1, 0.5, 20.0, 0, 1),
    (APRIL, FEBRUARY, 2, 2, 2, 1.0, 31.0, 1, 0),
    (MAY, JANUARY, 2, 2, 1, 0.5, 20.0, 0, 0),
    (MAY, FEBRUARY, 2, 2, 2, 1.0, 31.0, 0, 0),
]


def write_input_tables(spark, data_dir, loads, reports):
    updates = [
        (update_id, user_id, 1, label, observed_at)
        for update_id, (user_id, label, observed_at) in enumerate(reports)
    ]
    schema = "update_id bigint, user_id bigint, record_sequence bigint, defaulter bigint, observed_at timestamp_ntz"
    make_loan_book(spark, loads).coalesce(1).write.parquet(
        f"{data_dir}/loan_book.parquet"
    )
    create_small_df(spark, updates * 2, schema).coalesce(1).write.parquet(
        f"{data_dir}/outcome_updates.parquet"
    )
    return str(data_dir)


def test_closes_are_stored_incrementally_and_resume_after_interruption(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path / "data", LOADS, REPORTS)
    store = Store(spark, tmp_path, JOB_NAME)
    result = close_months(spark, data_dir, str(tmp_path))
    assert sorted(result.collect()) == EXPECTED
    assert_matches_sql_definition(result, data_dir, "close_months")
    layers = sorted(tmp_path.glob(f"{JOB_NAME}/records/layers/*/*=*"))
    assert [
        sum(pq.read_metadata(file).num_rows for file in layer.glob("*.parquet"))
        for layer in layers
    ] == [3, 3, 2]
    quarantine = store.within("quarantine").current()
    assert (
        quarantine.read("unkeyed_rows").count(),
        quarantine.read("invalid_updates").count(),
    ) == (1, 2)

    # Roll back the last two commits to simulate a run that was killed before writing them.
    for commit in sorted(tmp_path.glob(f"{JOB_NAME}/records/commits/0*.json"))[2:]:
        commit.unlink()
    last_close = CloseStore(store).read()
    assert (
        last_close.month,
        sorted(last_close.cohorts.collect()),
        last_close.records.count(),
    ) == (FEBRUARY, EXPECTED[1:3], 4)
    assert sorted(close_months(spark, data_dir, str(tmp_path)).collect()) == EXPECTED
    assert CloseStore(store).months() == [JANUARY, FEBRUARY, APRIL, MAY]
    assert dict(
        CloseStore(store).read().records.select("user_id", "defaulter").collect()
    ) == {1: 0, 2: 1, 3: 1, 4: 1, 5: 1}
    assert dict(
        CloseStore(store).read(JANUARY).records.select("user_id", "defaulter").collect()
    ) == {1: 1, 2: 0, 3: None}


def test_late_arriving_data_is_included_from_the_next_close(spark, tmp_path):
    partial_dir = write_input_tables(spark, tmp_path / "early", LOADS[:2], [])
    published = close_months(spark, partial_dir, str(tmp_path)).collect()
    assert published == [(JANUARY, JANUARY, 2, 2, 1, 0.5, 1e300, 1, 0)]
    assert close_months(spark, partial_dir, str(tmp_path)).collect() == published
    full_dir = write_input_tables(spark, tmp_path / "full", LOADS, REPORTS)
    assert (
        sorted(close_months(spark, full_dir, str(tmp_path)).collect())
        == published + EXPECTED[1:]
    )


def test_empty_inputs_produce_no_closes(spark, tmp_path):
    result = close_months(
        spark, write_input_tables(spark, tmp_path / "data", [], []), str(tmp_path)
    )
    assert result.collect() == [] and result.dtypes[:2] == [
        ("close_month", "date"),
        ("cohort_month", "date"),
    ]
    with pytest.raises(MissingInputError, match="No such close"):
        CloseStore(Store(spark, tmp_path, JOB_NAME)).read()
