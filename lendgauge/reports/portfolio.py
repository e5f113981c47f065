"""Reports on the distribution of risk and exposure across the loan book."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import banding, portfolio, segments
from lendgauge.operators.segments import RISK_SEGMENTS, MEDIAN_COLUMNS
from lendgauge.schema import TARGET
from lendgauge.session import run_concurrently, checkpoint
from lendgauge.sources.tables import LOAN_BOOK, cleaned_book, read_table


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the portfolio's default, exposure and data-quality KPIs in one row."""
    return portfolio.overview(cleaned_book(spark, data_dir))


def monthly_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio KPIs for each reporting month."""
    return portfolio.monthly_overview(cleaned_book(spark, data_dir))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default rate, exposure and median loan terms for each business segment that meets the minimum size."""
    book = checkpoint(
        cleaned_book(spark, data_dir).select(
            *RISK_SEGMENTS, *MEDIAN_COLUMNS.values(), TARGET
        )
    )
    shares, medians = run_concurrently(
        spark,
        lambda: segments.compute_segment_shares(book, RISK_SEGMENTS),
        lambda: segments.compute_segment_medians(book, RISK_SEGMENTS),
    )
    return segments.segment_risk(shares, medians)


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sufficiently large segments with default rates well above the portfolio's, with their exposure at risk."""
    return segments.find_high_risk_segments(
        segments.compute_segment_shares(cleaned_book(spark, data_dir), RISK_SEGMENTS)
    )


def segment_exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all business segments by exposure, with their lift and exposure at risk."""
    return segments.rank_by_exposure(
        segments.compute_segment_shares(cleaned_book(spark, data_dir), RISK_SEGMENTS)
    )


def two_way_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default risk grouped by pairs of segment columns."""
    return segments.compute_two_way_risk(cleaned_book(spark, data_dir))


def quantile_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by decile or count bucket for the main numeric columns."""
    return banding.quantile_risk(cleaned_book(spark, data_dir))


def pricing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk and return by decile of interest rate, leverage, amount and income."""
    return banding.pricing_bands(cleaned_book(spark, data_dir))


def flag_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each data-quality flag's frequency and the default rate of flagged records."""
    return segments.compute_flag_risk(cleaned_book(spark, data_dir))


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record and exposure concentration for each main segment column."""
    totals = segments.compute_segment_totals(
        cleaned_book(spark, data_dir), segments.CONCENTRATION_SEGMENTS
    )
    return segments.compute_segment_concentration(totals)


def borrower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exposure concentration among the largest borrowers."""
    return portfolio.borrower_concentration(read_table(spark, data_dir, LOAN_BOOK))


def proxy_group_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report defaults and exposure by sensitive or proxy group. For fairness reviews, never for lending decisions."""
    return segments.summarise_groups(
        segments.compute_segment_shares(
            cleaned_book(spark, data_dir), segments.PROXY_SEGMENTS
        )
    )


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and borrower counts for the high-cardinality industry, role and area segments."""
    return segments.approx_profile_segments(cleaned_book(spark, data_dir))
