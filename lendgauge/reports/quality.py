"""Data-quality reports on the completeness and validity of the loan book."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import checks, distributions, portfolio, profiling
from lendgauge.operators.cleaning import QUALITY_COLUMNS, clean
from lendgauge.operators.frames import with_columns
from lendgauge.schema import (
    CLEANED_COLUMNS,
    RECORD_COLUMNS,
    REPAYMENT_RATIO_COLUMNS,
    REPAYMENT_COLUMNS,
    ROW_ID,
    TARGET,
    STRING_COLUMNS,
)
from lendgauge.sources.tables import LOAN_BOOK, cleaned_book, read_table


def book_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned book's record keys, labels and values for modelling."""
    return checks.integrity_checks(cleaned_book(spark, data_dir))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's quality flags, issue counts and repayment ratios as an audit trail for cleaning."""
    return cleaned_book(spark, data_dir).select(ROW_ID, *QUALITY_COLUMNS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, missing values, duplicates and the default rate before and after cleaning."""
    book = read_table(spark, data_dir, LOAN_BOOK)
    return profiling.cleaning_audit(book, clean(book)).drop(
        "target_missing_count", "column_count"
    )


def missingness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each column's completeness before and after cleaning."""
    raw_aliases, cleaned_aliases = (
        {f"{stage}:{name}": name for name in RECORD_COLUMNS}
        for stage in ("raw", "cleaned")
    )
    combined_df = with_columns(
        clean(with_columns(read_table(spark, data_dir, LOAN_BOOK), **raw_aliases)),
        **cleaned_aliases,
    )
    grades_df = profiling.grade_missingness(
        profiling.profile_columns(combined_df, [*raw_aliases, *cleaned_aliases])
    )
    summary_df = with_columns(
        grades_df,
        stage="split_part(column_name, ':', 1)",
        column_name="split_part(column_name, ':', 2)",
    )
    return summary_df.select("stage", *grades_df.columns)


def missingness_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether missing values are associated with default."""
    return profiling.compute_missingness_by_target(
        cleaned_book(spark, data_dir),
        [name for name in CLEANED_COLUMNS if name != TARGET],
    )


def column_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the governance role, completeness and distinct count of each column in the cleaned book."""
    profile = profiling.profile_columns(
        cleaned_book(spark, data_dir), (*CLEANED_COLUMNS, *QUALITY_COLUMNS)
    )
    return profiling.build_data_dictionary(profile)


def numeric_column_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify numeric columns as flags, identifiers, codes or measures based on their values."""
    numeric_columns = [
        name
        for name in (*CLEANED_COLUMNS, *QUALITY_COLUMNS)
        if name not in STRING_COLUMNS
    ]
    return profiling.classify_numeric_columns(
        profiling.profile_columns(cleaned_book(spark, data_dir), numeric_columns)
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's distribution and flag those skewed enough for a log transform."""
    return distributions.numeric_profile(cleaned_book(spark, data_dir))


def repayment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the repayment columns by target class to assess target leakage."""
    book = cleaned_book(spark, data_dir)
    columns = (*REPAYMENT_COLUMNS, *REPAYMENT_RATIO_COLUMNS)
    return distributions.with_class_means(
        distributions.numeric_profile(book, columns), book, columns
    )


def outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact tail percentiles and IQR outliers for each measure."""
    return distributions.outlier_review(cleaned_book(spark, data_dir))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each categorical column by cardinality, which determines how it can be encoded."""
    profile = profiling.profile_columns(cleaned_book(spark, data_dir), STRING_COLUMNS)
    return profiling.grade_cardinality(profile).drop("encoding_advice")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share, default rate, frequency rank and rarity of every level in each categorical column."""
    return profiling.compute_level_distribution(
        cleaned_book(spark, data_dir), STRING_COLUMNS
    )


def quality_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, unexpected labels and data quality per label."""
    return portfolio.quality_by_target(cleaned_book(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large loan book in a single pass, using approximate distinct counts and percentiles."""
    return profiling.approx_profile_columns(
        cleaned_book(spark, data_dir), CLEANED_COLUMNS
    )
