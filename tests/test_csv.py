"""Tests for parallel CSV reads and schema inference."""

import csv
import math
import re

import pyarrow.parquet as pq
import pytest
from lendgauge.sources.csv_files import find_multiline_files
from lendgauge.sources.inference import NULL_TOKENS
from lendgauge.sources.tables import read_table

pytestmark = pytest.mark.background


def make_small_split_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    return session


def write_csv(path, records):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(records)


def test_only_multiline_files_are_read_as_a_single_partition(spark, tmp_path):
    single_line = [(i, f'Dock, "Quick" {i}') for i in range(6000)]
    multiline = [(-i, f'first\n"second",{i}\nthird') for i in range(1, 2000)]
    write_csv(tmp_path / "loan_book.csv/plain.csv", [("row_id", "role"), *single_line])
    write_csv(
        tmp_path / "loan_book.csv/with breaks.csv", [("row_id", "role"), *multiline]
    )
    rows = read_table(
        make_small_split_session(spark), str(tmp_path), "loan_book"
    ).selectExpr("*", "spark_partition_id()")
    rows = rows.collect()
    assert sorted(row[:2] for row in rows) == sorted(single_line + multiline)
    assert len({row[2] for row in rows if row.row_id >= 0}) >= 10
    assert len({row[2] for row in rows if row.row_id < 0}) == 1


def test_multiline_detection_ignores_quotes_in_unquoted_fields(spark, tmp_path):
    (tmp_path / "hidden.csv").write_text('a,b,c\n5" disk,"two\nlines",7" disk\n')
    (tmp_path / "harmless.csv").write_text('a,b,c\n5" disk,"",\n')
    assert [
        path.rpartition("/")[2] for path in find_multiline_files(spark, str(tmp_path))
    ] == ["hidden.csv"]


def test_undeclared_column_types_are_inferred_from_all_rows(spark, tmp_path):
    header = ("visits", "ratio", "vip", "late text", "unused", "too.big", "pincode")
    records = [(i, i, "TRUE", i, "", 1, "007") for i in range(3000)]
    write_csv(
        tmp_path / "loan_book.csv",
        [header, *records, (" n/a ", "1e-1", "false", "12,500", "", 2**63, "008")],
    )
    df = read_table(make_small_split_session(spark), str(tmp_path), "loan_book")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
        "string",
    ]
    assert df.filter("NOT vip").collect() == [
        (None, 0.1, False, "12,500", None, 2.0**63, "008")
    ]


def reference_value_kind(value):
    text = value.strip().lower()
    if text in NULL_TOKENS:
        return "missing"
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return "integer"
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", text
    ) and math.isfinite(float(text)):
        return "decimal"
    return "boolean" if text in ("true", "false") else "text"


def reference_inferred_type(kinds):
    kinds_by_dtype = {
        None: set(),
        "bigint": {"integer"},
        "double": {"integer", "decimal"},
        "boolean": {"boolean"},
    }
    return next(
        (
            dtype
            for dtype, allowed in kinds_by_dtype.items()
            if set(kinds) - {"missing"} <= allowed
        ),
        "string",
    )
