"""Tests for tables that persist across runs: outcomes, the experiment log and monthly drift."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lendgauge.errors import MissingInputError
from lendgauge.operators.frames import create_small_df
from lendgauge.operators.outcomes import (
    extract_book_outcomes,
    get_current_outcomes,
    extract_update_outcomes,
)
from lendgauge.plans.outcomes import merge_into, upsert_outcomes
from lendgauge.sources.store import Store
from lendgauge.sources.tables import read_table
from tests.support import assert_matches_sql_definition

pytestmark = pytest.mark.background


def make_runs_df(spark, *runs):
    records = [
        (run_id, "x", datetime(2025, 1, 1), "model", "forest", "train", *json_fields)
        for run_id, *json_fields in runs
    ]
    schema = "run_id bigint, experiment_id string, timestamp_utc timestamp_ntz, model_name string, model_family string"
    return create_small_df(
        spark, records, f"{schema}, stage string, params string, metrics string"
    )


def test_outcome_merge_is_independent_of_order_batching_and_duplicates(
    spark, data_dir, tmp_path
):
    store = Store(spark, tmp_path, "outcomes")
    updates_df = read_table(spark, data_dir, "outcome_updates")
    merge_into(store, extract_update_outcomes(updates_df.filter("update_id % 2 = 0")))
    merge_into(store, extract_book_outcomes(read_table(spark, data_dir, "loan_book")))
    assert_matches_sql_definition(
        get_current_outcomes(merge_into(store, extract_update_outcomes(updates_df))),
        data_dir,
        "upsert_outcomes",
    )


def test_published_table_stays_readable_while_next_version_is_written(spark, tmp_path):
    store = Store(spark, tmp_path, "job")
    store.publish("live", spark.range(1))
    snapshot_df = store.published("live")
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            "live", spark.range(5).selectExpr("bigint(raise_error('stopped')) AS id")
        )
    assert store.published("live").count() == 1
    store.publish("live", spark.range(2))
    assert (snapshot_df.count(), store.published("live").count()) == (1, 2)


def test_outcome_upsert_rerun_does_not_rewrite_rows(spark, small_dir, tmp_path):
    def list_non_empty_files():
        return {
            file
            for file in (tmp_path / "outcomes/outcomes").rglob("*.parquet")
            if pq.read_metadata(file).num_rows
        }

    upsert_outcomes(spark, small_dir, str(tmp_path))
    files_before = list_non_empty_files()
    assert_matches_sql_definition(
        upsert_outcomes(spark, small_dir, str(tmp_path)), small_dir, "upsert_outcomes"
    )
    assert list_non_empty_files() == files_before


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    store = Store(spark, tmp_path, "job")
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    for records in ([(1, january), (1, february)], [(2, february)]):
        store.replace_partitions(
            "drift", create_small_df(spark, records, "run int, month date"), ["month"]
        )
    assert sorted(spark.read.parquet(store.path("drift")).collect()) == [
        (1, january),
        (2, february),
    ]


def test_missing_tables_raise_descriptive_errors(spark, data_dir, tmp_path):
    with pytest.raises(MissingInputError, match="Run the 'clean' stage first"):
        Store(spark, tmp_path, "clean").read("cleaned")
    with pytest.raises(MissingInputError, match="no table ledger.*loan_book"):
        read_table(spark, data_dir, "ledger")
