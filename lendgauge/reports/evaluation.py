"""Reports on the models in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.syntax import month_start
from lendgauge.operators import limits, metrics, score_bands, thresholds
from lendgauge.operators.features import BUSINESS_SEGMENTS
from lendgauge.operators.frames import with_columns
from lendgauge.operators.thresholds import MILLIS, OUTCOMES
from lendgauge.schema import HELD_OUT_SPLITS, MODEL_NAME, SPLIT, TEST, VALIDATION
from lendgauge.session import checkpoint
from lendgauge.sources.tables import (
    load_engineered_book,
    load_labelled_scores,
    read_table,
)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, classification metrics and business cost at the default threshold."""
    return metrics.compute_classification_metrics(
        load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS)
    )


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact average precision and ROC-AUC, and report their Brier scores."""
    ranked_df = metrics.rank_models(
        metrics.compute_ranking_metrics(
            load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS)
        )
    )
    return ranked_df.select(
        MODEL_NAME,
        SPLIT,
        "row_count",
        "default_count",
        *metrics.RANKING_METRIC_COLUMNS,
        "selection_rank"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ranking metrics per model and month across the whole prediction log."""
    scores = with_columns(
        load_labelled_scores(spark, data_dir).filter("scored_at IS NOT NULL"),
        score_month=month_start("scored_at"),
    )
    return metrics.compute_approx_ranking_metrics(scores, [MODEL_NAME, "score_month"])


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation defaults captured in each score decile, per model."""
    return score_bands.lift_table(load_labelled_scores(spark, data_dir, VALIDATION))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates in ten equal-frequency bins of validation scores."""
    return score_bands.calibration_table(
        load_labelled_scores(spark, data_dir, VALIDATION)
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report defaults and review volume by test score decile."""
    return score_bands.score_deciles(load_labelled_scores(spark, data_dir, TEST))


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model across the standard threshold grid, which is used for all threshold selection."""
    return thresholds.threshold_grid(
        load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS)
    )


def _build_validation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_grid(load_labelled_scores(spark, data_dir, VALIDATION))


def threshold_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best thresholds for twelve objectives, with test metrics and the recommended one flagged."""
    grid = checkpoint(threshold_grid(spark, data_dir))
    shortlist_df = thresholds.with_test_outcomes(
        thresholds.shortlist(grid), grid, ["recall", "business_cost"]
    )
    return shortlist_df.select(
        MODEL_NAME,
        "objective",
        MILLIS,
        *OUTCOMES,
        "test_recall",
        "test_business_cost",
        "recommended"
    )


def shortlist_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by their lowest-cost shortlisted threshold within the review cap."""
    return thresholds.shortlist_comparison(
        thresholds.shortlist(_build_validation_grid(spark, data_dir))
    )


def policy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a model and threshold for each of four review-capacity policies."""
    return thresholds.policy_options(_build_validation_grid(spark, data_dir))


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the sensitivity of model and threshold selection across twelve cost scenarios."""
    return thresholds.cost_sensitivity(_build_validation_grid(spark, data_dir))


def validation_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the selected model on validation and test data at the default and operating thresholds."""
    scores = load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS)
    grid = checkpoint(thresholds.threshold_grid(scores))
    return thresholds.evaluation_views(
        scores, grid, thresholds.first_choice(thresholds.operating_points(grid))
    )


def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected model's validation and test metrics at its operating threshold."""
    return thresholds.metric_stability(
        validation_test_summary(spark, data_dir).filter("is_operating_threshold")
    )


def weak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business segments where each model produces false negatives or false positives."""
    return metrics.find_weak_segments(
        load_labelled_scores(spark, data_dir, TEST),
        load_engineered_book(spark, data_dir),
        BUSINESS_SEGMENTS,
    )


def risk_limit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's monthly KPIs against the committee's manually entered risk limits."""
    kpis = limits.monthly_model_kpis(load_labelled_scores(spark, data_dir))
    return limits.limit_status(kpis, read_table(spark, data_dir, "risk_limits"))
