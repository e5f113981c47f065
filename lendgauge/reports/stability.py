"""Reports on drift between the training and held-out splits."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import drift, stability
from lendgauge.operators.policy import MODEL_FEATURES
from lendgauge.schema import NUMERIC_APPLICATION_FEATURES, SPLIT, STRING_COLUMNS
from lendgauge.session import checkpoint
from lendgauge.sources.tables import (
    LOAN_BOOK,
    cleaned_book,
    load_engineered_book,
    read_table,
)


def numeric_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bin population stability index (PSI) contributions for numeric features."""
    bucket_counts = drift.numeric_buckets(
        cleaned_book(spark, data_dir), NUMERIC_APPLICATION_FEATURES
    )
    return drift.compute_psi_bins(checkpoint(bucket_counts)).withColumnRenamed(
        "side", SPLIT
    )


def categorical_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-level PSI contributions for categorical columns."""
    bucket_counts = drift.categorical_buckets(
        cleaned_book(spark, data_dir), STRING_COLUMNS
    )
    return drift.compute_psi_bins(checkpoint(bucket_counts)).withColumnRenamed(
        "side", SPLIT
    )


def worst_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's maximum PSI across the held-out splits, with its drift grade."""
    return drift.get_max_drift(
        drift.summarise_drift(
            drift.compute_bucket_counts(
                cleaned_book(spark, data_dir),
                NUMERIC_APPLICATION_FEATURES,
                STRING_COLUMNS,
            )
        )
    )


def ks_split_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's distribution across splits using the Kolmogorov-Smirnov test."""
    return drift.compute_distribution_shift(cleaned_book(spark, data_dir))


def target_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the splits have the expected sizes and a stable default rate."""
    return stability.target_stability(read_table(spark, data_dir, LOAN_BOOK))


def missingness_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model feature's missing rate in every split against the training split."""
    return stability.missingness_stability(
        load_engineered_book(spark, data_dir), MODEL_FEATURES
    )


def numeric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare means and medians in every split against the training split."""
    return stability.numeric_stability(cleaned_book(spark, data_dir))
