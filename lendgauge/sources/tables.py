"""Input table readers. Table X resolves to the file or directory X.parquet in the data directory, or else X.csv."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import MissingInputError
from lendgauge.functions.syntax import is_in
from lendgauge.operators.cleaning import clean
from lendgauge.operators.features import add_features
from lendgauge.operators.frames import require_columns
from lendgauge.operators.metrics import filter_valid_scores
from lendgauge.schema import RECORD_COLUMNS, ROW_ID, SPLIT
from lendgauge.sources import files
from lendgauge.sources.csv_files import (
    CSV_OPTIONS,
    read_csv_text,
    cast_declared_columns,
    cast_all_columns,
)

LOAN_BOOK = "loan_book"
MODEL_SCORES = "model_scores"
OUTCOME_UPDATES = "outcome_updates"

# Supported file formats, in order of preference.
FORMATS = ("parquet", "csv")


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str:
    for file_format in FORMATS:
        if files.exists(spark, f"{data_dir}/{name}.{file_format}"):
            return file_format
    raise MissingInputError(
        f"There is no table {name} in {data_dir}. Found: {files.list_names(spark, data_dir)}."
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table, or raise `MissingInputError` listing the available tables."""
    file_format = _detect_format(spark, data_dir, name)
    path = f"{data_dir}/{name}.{file_format}"
    return (
        cast_all_columns(read_csv_text(spark, path))
        if file_format == "csv"
        else spark.read.load(path, file_format)
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash that changes whenever any of the table's files changes."""
    return files.fingerprint(
        spark, [f"{data_dir}/{name}.{_detect_format(spark, data_dir, name)}"]
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream using its current schema. Undeclared CSV columns remain strings."""
    file_format = _detect_format(spark, data_dir, name)
    options = CSV_OPTIONS if file_format == "csv" else {}
    schema = spark.read.load(
        f"{data_dir}/{name}.{file_format}", file_format, **options
    ).schema
    options = options | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # The file stream source accepts a single file only if its path is a glob pattern.
    stream_df = spark.readStream.load(
        f"{data_dir}/{{{name}.{file_format}}}", file_format, schema, **options
    )
    return cast_declared_columns(stream_df) if file_format == "csv" else stream_df


def read_loan_book_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the loan book as a stream, raising an error that lists any missing required columns."""
    stream_df = read_table_stream(spark, data_dir, LOAN_BOOK, files_per_batch)
    return require_columns(
        stream_df, (ROW_ID, *RECORD_COLUMNS, "reported_at", "loaded_at"), LOAN_BOOK
    )


def cleaned_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the loan book, adding data quality flags."""
    return clean(read_table(spark, data_dir, LOAN_BOOK))


def load_engineered_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned loan book and add derived features."""
    return add_features(cleaned_book(spark, data_dir))


def load_labelled_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Load the prediction log scores that are valid for evaluation, optionally filtered to the given splits."""
    scores_df = filter_valid_scores(read_table(spark, data_dir, MODEL_SCORES))
    return scores_df.filter(is_in(SPLIT, splits)) if splits else scores_df
