"""Derived features, splits and samples of the loan book."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import profiling, sampling
from lendgauge.operators.drift import IS_TRAIN
from lendgauge.operators.features import CREDIT_FEATURES
from lendgauge.operators.policy import MODEL_FEATURES
from lendgauge.schema import ROW_ID, SEED, TARGET
from lendgauge.sources.tables import LOAN_BOOK, load_engineered_book, read_table


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the business bands, affordability buffer and risk flags for each record."""
    return load_engineered_book(spark, data_dir).select(ROW_ID, *CREDIT_FEATURES)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model feature with its family, policy, completeness and most frequent values."""
    records = load_engineered_book(spark, data_dir)
    return profiling.build_feature_catalog(
        records, MODEL_FEATURES, profiling.build_feature_policy(records, MODEL_FEATURES)
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create a new random train/validation/test split, stratified by the target."""
    return sampling.assign_splits(
        read_table(spark, data_dir, LOAN_BOOK).select(ROW_ID, TARGET), seed
    )


def resample_train(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each training row's copy count when under- or oversampling to a 1:2 minority-to-majority ratio."""
    train_df = read_table(spark, data_dir, LOAN_BOOK).filter(IS_TRAIN)
    return sampling.resampling_copies(train_df.select(ROW_ID, TARGET), seed)
