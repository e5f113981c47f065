"""Group fairness metrics, using the largest group in each segment column as the reference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.functions.numbers import has_valid_label, ratio
from lendgauge.functions.syntax import literal, quoted
from lendgauge.operators.frames import (
    with_columns,
    melt_segments,
    select_columns,
    combine_by_key,
    aggregate_by,
)
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.metrics import compute_ranking_metrics
from lendgauge.operators.segments import MIN_SEGMENT_ROWS, PROXY_SEGMENTS, SEGMENT_KEYS
from lendgauge.schema import OPERATING_THRESHOLD, SCORE, TARGET
from lendgauge.session import checkpoint


def compute_group_fairness(
    scored_df: DataFrame,
    segments: Sequence[str] = PROXY_SEGMENTS,
    threshold: float = OPERATING_THRESHOLD,
    min_rows: int = MIN_SEGMENT_ROWS,
    target: str = TARGET,
) -> DataFrame:
    """Compute review rates, performance metrics and disparities from the largest group, for groups of any size.

    `scored_df` is read several times, so pass a stored table or a checkpointed DataFrame.
    """
    long_df = melt_segments(
        scored_df,
        segments,
        SCORE,
        label=quoted(target),
        flagged=f"{SCORE} >= {literal(threshold)}",
    )
    is_labelled = has_valid_label("label")
    rates_df = aggregate_by(
        long_df,
        SEGMENT_KEYS,
        row_count="count(*)",
        meets_min_rows=f"count(*) >= {min_rows}",
        labelled_count=f"count_if({is_labelled})",
        review_rate="avg(int(flagged))",
        recall="avg(int(flagged)) FILTER (WHERE label = 1)",
        false_positive_rate="avg(int(flagged)) FILTER (WHERE label = 0)",
        calibration_gap=f"avg({SCORE} - label) FILTER (WHERE {is_labelled})",
    )
    auc_df = compute_ranking_metrics(
        long_df.filter(is_labelled), SEGMENT_KEYS, target="label"
    ).select(*SEGMENT_KEYS, "roc_auc")
    metrics_df = checkpoint(
        select_columns(
            combine_by_key(SEGMENT_KEYS, rates_df, auc_df),
            *rates_df.columns[:-1],
            "roc_auc",
            "calibration_gap",
        )
    )
    reference_group_expr = "min(struct(-row_count, segment_value, review_rate, recall, false_positive_rate))"
    return with_columns(
        join_lookup(
            metrics_df,
            aggregate_by(metrics_df, ["segment_column"], largest=reference_group_expr),
            ["segment_column"],
        ),
        reference_value="largest.segment_value",
        review_rate_ratio=ratio("review_rate", "largest.review_rate"),
        recall_gap="recall - largest.recall",
        false_positive_gap="false_positive_rate - largest.false_positive_rate",
    ).drop("largest")
