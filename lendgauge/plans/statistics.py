"""Exploratory statistical analysis run before modelling."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.syntax import literal
from lendgauge.operators import (
    checks,
    correlation,
    distributions,
    drift,
    segments,
    significance,
    stability,
)
from lendgauge.operators.frames import select_columns, stack
from lendgauge.schema import (
    EXPOSURE,
    REPAYMENT_RATIO_COLUMNS,
    REPAYMENT_COLUMNS,
    TARGET,
)
from lendgauge.session import run_concurrently
from lendgauge.sources.store import Store, checkpoint_columnar
from lendgauge.sources.tables import cleaned_book


class _FindingRule(NamedTuple):
    """The source table, strength metric and reporting condition for one type of finding."""

    table: str
    strength: str
    notable_if: str = "true"
    subject: str = "feature"
    detail: str = "string(NULL)"


_FINDING_RULES = {
    "Segment risk": _FindingRule(
        "segment_risk",
        "default_rate_pct",
        subject="segment_column",
        detail="segment_value",
    ),
    "Outliers": _FindingRule(
        "outlier_review", "iqr_outlier_pct", "iqr_outlier_pct > 5"
    ),
    "Multicollinearity": _FindingRule(
        "pearson_pairs", "abs(correlation)", "is_high", "feature_1", "feature_2"
    ),
    "Categorical association": _FindingRule("chi_square_tests", "cramers_v"),
    "Numeric association": _FindingRule(
        "mean_difference_tests", "abs(point_biserial_r)"
    ),
}
_LEVEL_COLUMNS = sorted(
    {
        *significance.LEVELLED_COLUMNS,
        *segments.RISK_SEGMENTS,
        *segments.PROXY_SEGMENTS,
        EXPOSURE,
        TARGET,
    }
)


def action_register(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the strongest finding that meets the reporting condition in each review area."""

    def get_top_finding(area: str, rule: _FindingRule) -> DataFrame:
        notable_df = tables[rule.table].filter(
            f"{rule.notable_if} AND {rule.strength} IS NOT NULL"
        )
        findings = select_columns(
            notable_df,
            area=literal(area),
            subject=rule.subject,
            detail=rule.detail,
            strength=rule.strength,
        )
        return findings.orderBy(
            ["strength", "subject", "detail"], ascending=[False, True, True]
        ).limit(1)

    return stack(get_top_finding(area, rule) for area, rule in _FINDING_RULES.items())


def review_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run exploratory tests on the cleaned loan book and return the findings to address during modelling."""
    book = cleaned_book(spark, data_dir)
    with Store(spark, output_dir, "statistics").draft() as store:
        meets_min_rows = f"row_count >= {segments.MIN_SEGMENT_ROWS}"
        # String normalisation is the expensive part of cleaning, so checkpoint once for all tables that use categoricals.
        categorical_df, histogram = run_concurrently(
            spark,
            lambda: checkpoint_columnar(select_columns(book, *_LEVEL_COLUMNS)),
            lambda: distributions.sliced_histogram(book),
        )
        tables = store.write_all(
            spearman_pairs=lambda: correlation.spearman_pairs(book),
            split_distribution_shift=lambda: drift.compute_distribution_shift(book),
            outlier_review=lambda: distributions.outlier_review(
                book, histogram=histogram
            ),
            numeric_profile=lambda: distributions.numeric_profile(
                book, histogram=histogram
            ),
            rank_sum_tests=lambda: significance.rank_sum_tests(book),
            category_association=lambda: significance.category_association(
                categorical_df
            ),
            chi_square_tests=lambda: significance.chi_square_tests(categorical_df),
            pearson_pairs=lambda: correlation.pearson_pairs(book),
            variance_inflation=lambda: correlation.variance_inflation(book),
            mean_difference_tests=lambda: significance.mean_difference_tests(book),
            segment_risk=lambda: segments.compute_segment_totals(
                categorical_df, segments.RISK_SEGMENTS
            ).filter(meets_min_rows),
            two_way_segment_risk=lambda: segments.compute_two_way_risk(categorical_df),
            proxy_groups=lambda: segments.summarise_groups(
                segments.compute_segment_shares(categorical_df, segments.PROXY_SEGMENTS)
            ),
            split_target_stability=lambda: stability.target_stability(book),
        )
        repayment_cols = (*REPAYMENT_COLUMNS, *REPAYMENT_RATIO_COLUMNS)
        return store.write_all(
            repayment_profile=lambda: distributions.with_class_means(
                tables["numeric_profile"], book, repayment_cols
            ),
            action_register=lambda: action_register(tables),
            readiness_gate=lambda: checks.readiness_gate(spark, tables),
        )["action_register"]
