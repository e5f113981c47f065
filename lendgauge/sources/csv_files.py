"""Read CSV tables of any size.

Spark can split a file across tasks only if every record is on one line. A file with a newline in a quoted field must be
read by a single task. An initial parallel scan of the lines finds the files that need the slower multiLine mode.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.functions.syntax import quoted
from lendgauge.operators.frames import with_columns
from lendgauge.schema import COLUMN_TYPES, DECLARED_STRING_COLUMNS
from lendgauge.sources.inference import cast_inferred_columns

# Options for reading any standard CSV file. A record with too few or too many fields fails the job.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "columnPruning": "false",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_COMPLETE_RECORD_PATTERN = rf"\A\x{{FEFF}}?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FILE_PATH_COLUMN = "_metadata.file_path"


def find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files containing a line that may not be a complete CSV record."""
    line = F.col("value")
    unmatched_lines = spark.read.text(path).where(
        line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
    )
    return [
        file_path
        for (file_path,) in unmatched_lines.select(_FILE_PATH_COLUMN)
        .distinct()
        .collect()
    ]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from the header."""
    multiline_df = spark.read.load(path, "csv", **CSV_OPTIONS)
    single_line_df = spark.read.load(
        path, "csv", multiline_df.schema, **CSV_OPTIONS | {"multiLine": "false"}
    )
    if not (multiline_files := find_multiline_files(spark, path)):
        return single_line_df
    # Spark pushes down file path filters, so excluded files are pruned before they are opened.
    is_multiline_file = F.col(_FILE_PATH_COLUMN).isin(multiline_files)
    return multiline_df.where(is_multiline_file).union(
        single_line_df.where(~is_multiline_file)
    )


def cast_declared_columns(df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types. Values that cannot be cast become null."""

    def build_cast_expr(name: str) -> str:
        # Spreadsheets and pandas write an integer as '3.0' if its column has missing values.
        value_expr = (
            rf"regexp_replace({quoted(name)}, r'\.0*$', '')"
            if COLUMN_TYPES[name] == "bigint"
            else quoted(name)
        )
        return f"try_cast({value_expr} AS {COLUMN_TYPES[name]})"

    return with_columns(
        df,
        **{name: build_cast_expr(name) for name in df.columns if name in COLUMN_TYPES},
    )


def cast_all_columns(df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types, and all others to types inferred from their values."""
    undeclared_columns = [
        name
        for name in df.columns
        if name not in COLUMN_TYPES and name not in DECLARED_STRING_COLUMNS
    ]
    return cast_declared_columns(cast_inferred_columns(df, undeclared_columns))
