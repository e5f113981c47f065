from datetime import datetime
from types import SimpleNamespace

import pytest

from lendgauge.errors import MissingInputError
from lendgauge.operators.cleaning import clean
from lendgauge.session import CHECKPOINT_DIR_KEY, run_concurrently, get_checkpoint_dir
from lendgauge.sources.files import fingerprint
from lendgauge.sources.store import Store
from lendgauge.sources.tables import read_table
from tests.support import make_loan_book


def test_loan_book_round_trips_through_csv(spark, tmp_path):
    edge_case = {
        "industry": ' Dock, "Quick" \\ Yard ',
        "amount": 0.1 + 0.2,
        "reported_at": datetime(2025, 3, 30, 2, 30, 0, 7),
    }
    book = make_loan_book(
        spark, [edge_case, {"user_id": None, "role": "two\nlines", "dependents": 10}]
    )
    Store(spark, tmp_path, "export").write_csv("loan_book.csv", book)
    reloaded_df = read_table(spark, str(tmp_path / "export"), "loan_book")
    assert reloaded_df.dtypes == book.dtypes
    assert sorted(reloaded_df.collect()) == sorted(book.collect())


def test_uncastable_csv_values_become_null(spark, tmp_path):
    (tmp_path / "loan_book.csv").write_text(
        "tenure_years,amount,role\n3.0,tbd,7\n2.5,1e3,\n"
    )
    assert read_table(spark, str(tmp_path), "loan_book").collect() == [
        (3, None, "7"),
        (None, 1000.0, None),
    ]


def test_malformed_csv_record_fails_the_job(spark, tmp_path):
    # The second record is intentionally missing a field.
    (tmp_path / "loan_book.csv").write_text("row_id,amount,remark\n1,5,fine\n2,7\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_table(spark, str(tmp_path), "loan_book").select("row_id").collect()


def test_fingerprint_changes_when_files_are_added_or_modified(spark, tmp_path):
    def write_and_fingerprint(name, content):
        (tmp_path / name).write_text(content)
        return fingerprint(spark, [str(tmp_path)])

    fingerprints = [
        write_and_fingerprint("a.csv", "1"),
        write_and_fingerprint("b.csv", "1"),
        write_and_fingerprint("a.csv", "2"),
    ]
    assert (
        len(set(fingerprints)) == 3
        and fingerprint(spark, [str(tmp_path)]) == fingerprints[-1]
    )


def test_column_aliases_are_resolved(spark):
    book = make_loan_book(
        spark, [{"amount": 50.0, "total_income_pa": 200.0, "dependents": 2}]
    )
    aliases = {
        "amount": "loan_amount",
        "total_income_pa": "income",
        "dependents": "number_of_dependents",
    }
    row = clean(
        book.withColumnsRenamed(aliases | {"number_of_loans": "loan_count"})
    ).first()
    assert (row.loan_to_income_ratio, row.dependents) == (0.25, 2)


def test_store_defaults_to_a_unique_path_under_the_checkpoint_dir(spark):
    first_path, second_path = (Store(spark, None, "job").path() for _ in range(2))
    assert first_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path


def test_task_failure_cancels_concurrent_tasks(spark):
    def run_forever():
        while True:
            spark.range(10**15).selectExpr("sum(id % 7)").collect()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: run_concurrently(spark, run_forever), lambda: 1 / 0
        )


def test_missing_checkpoint_dir_raises_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
