"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np

from lendgauge.definitions import build_sql_definition
from lendgauge.operators.frames import create_small_df
from lendgauge.schema import FIELD_TYPES, SCORE

BOOK_TYPES = {
    "row_id": "bigint",
    "user_id": "bigint",
    "record_sequence": "bigint",
    **FIELD_TYPES,
    "split": "string",
    "reported_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}
SCORE_TYPES = {
    "score_id": "bigint",
    "row_id": "bigint",
    "user_id": "bigint",
    "record_sequence": "bigint",
    "defaulter": "bigint",
    "split": "string",
    "model_name": "string",
    "predicted_default_probability": "double",
    "scored_at": "timestamp_ntz",
}


def make_df_from_dicts(spark, column_types, records):
    """Build a DataFrame from dicts, filling missing columns with nulls."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return create_small_df(
        spark,
        ([record.get(name) for name in column_types] for record in records),
        schema,
    )


def make_loan_book(spark, records):
    """Build a loan book. Unless overridden, rows are numbered from 1 and assigned to the training split."""
    defaults = {
        "record_sequence": 1,
        "split": "train",
        "loaded_at": datetime(2025, 1, 2),
    }
    numbered = (
        {"row_id": row_id, "user_id": row_id} | defaults | record
        for row_id, record in enumerate(records, 1)
    )
    return make_df_from_dicts(spark, BOOK_TYPES, numbered)


def make_scores_df(spark, records):
    """Build a prediction log from (score_id, model, split, label, probability) tuples."""
    names = (
        "score_id",
        "model_name",
        "split",
        "defaulter",
        "predicted_default_probability",
    )
    return make_df_from_dicts(
        spark,
        SCORE_TYPES,
        (dict(zip(names, record), row_id=record[0]) for record in records),
    )


def column(df, name, order_by="row_id"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def index_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def run_sql_definition(conn, name):
    return conn.sql(build_sql_definition(name))


def load_pandas_book(data_dir):
    """Return the loan book with engineered features as a pandas DataFrame, computed without Spark."""
    conn = connect_duckdb(data_dir)
    cleaned, features = (
        run_sql_definition(conn, name).df()
        for name in ("cleaned_book", "engineer_features")
    )
    book = cleaned.merge(features, on="row_id")
    return book.astype({name: float for name in book.select_dtypes("number")})


def same(actual, expected):
    """Compare values recursively with a floating-point tolerance, treating NaNs as equal."""
    if isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(expected, float) and math.isnan(expected):
        return isinstance(actual, float) and math.isnan(actual)
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual, expected):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float | None)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert same(
            tuple(actual_row), tuple(expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql_definition(result, data_dir, name):
    expected = run_sql_definition(connect_duckdb(data_dir), name)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def published(job_dir):
    """Return the path of a job's latest committed version, or job_dir if there is none, without using Spark."""
    commits = sorted(Path(job_dir).glob("commits/0*.json"))
    return Path(
        job_dir, json.loads(commits[-1].read_text())["folder"] if commits else ""
    )


def undo_last_commits(output_dir):
    """Delete each stream's last checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.glob("*/progress/*/commits"):
        for last_commit in sorted(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
        )[-1:]:
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def list_stored_names(directory):
    return {path.name for path in Path(directory).iterdir()}


def roc_auc(labels, scores):
    """Return the fraction of (default, non-default) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


LOAN_FEATURES = ["amount", "interest_rate", "home"]


def generate_loans(spark, n_rows, amount_limit=5000):
    """Generate synthetic loans. Default risk rises with the interest rate and, for renters only, with the amount."""
    loans = spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS row_id",
        "id AS user_id",
        "1L AS record_sequence",
        "CASE id % 20 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split",
        f"double(pmod(xxhash64(id, 1), {amount_limit})) AS amount",
        "double(pmod(xxhash64(id, 2), 25)) AS interest_rate",
        "if(xxhash64(id, 3) > 0, 'Rent', 'Own') AS home",
    )
    risk_expr = f"interest_rate + if(home = 'Rent', 30 * amount / {amount_limit}, 0)"
    return loans.selectExpr(
        "*", f"bigint(pmod(xxhash64(row_id, 4), 100) < {risk_expr}) AS defaulter"
    )


def collect_scores_by_row(model, df):
    return column(model.score(df).select("row_id", SCORE), SCORE)
