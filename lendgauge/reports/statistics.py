"""Exploratory statistical tests on the cleaned loan book."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import correlation, significance
from lendgauge.operators.drift import IS_TRAIN
from lendgauge.operators.policy import MODEL_FEATURES
from lendgauge.sources.tables import cleaned_book, load_engineered_book


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between measures and flag redundant pairs."""
    return correlation.pearson_pairs(cleaned_book(spark, data_dir))


def spearman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations between measures. These are robust to outliers."""
    return correlation.spearman_pairs(cleaned_book(spark, data_dir))


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's variance inflation factor (VIF) to detect multicollinearity."""
    return correlation.variance_inflation(cleaned_book(spark, data_dir))


def chi_square_vs_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of association with default for each categorical column and quality flag."""
    return significance.chi_square_tests(cleaned_book(spark, data_dir))


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure association between low-cardinality categorical columns to find redundant or proxy features."""
    return significance.category_association(cleaned_book(spark, data_dir))


def mean_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each measure's mean differs between defaults and non-defaults, and report effect sizes."""
    return significance.mean_difference_tests(cleaned_book(spark, data_dir))


def rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure between defaults and non-defaults using a nonparametric rank-sum test."""
    return significance.rank_sum_tests(cleaned_book(spark, data_dir))


def univariate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's univariate predictive power, using training rows only."""
    return significance.univariate_screening(
        load_engineered_book(spark, data_dir).filter(IS_TRAIN), MODEL_FEATURES
    )
