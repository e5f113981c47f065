"""Classification and ranking metrics for loan default scores.

Scores are expected in long format, with one row per record and model. All groups (by default, each
model and split) are evaluated in the same pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendgauge.functions.numbers import has_valid_label, ratio, divide_or_zero
from lendgauge.functions.syntax import case_when, literal, over, quoted
from lendgauge.operators.frames import (
    with_columns,
    melt_segments,
    select_columns,
    require_columns,
    stack,
    aggregate_by,
    explode_variants,
)
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.ordering import cumulative_counts
from lendgauge.operators.segments import MIN_SEGMENT_ROWS, SEGMENT_KEYS
from lendgauge.schema import (
    DEFAULT_THRESHOLD,
    MODEL_NAME,
    OPERATING_THRESHOLD,
    ROW_ID,
    SCORE,
    SPLIT,
    TARGET,
    VALIDATION,
)
from lendgauge.session import checkpoint

MODEL_AND_SPLIT = (MODEL_NAME, SPLIT)
CONFUSION_COLUMNS = (
    "true_negative",
    "false_positive",
    "false_negative",
    "true_positive",
)
RANKING_METRIC_COLUMNS = ("roc_auc", "pr_auc", "brier_score")
IS_VALID_SCORE = f"{SCORE} BETWEEN 0 AND 1"

ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.005


class Costs(NamedTuple):
    """Costs of a false negative (missed default) and a false positive (unnecessary review)."""

    false_negative: float = 5000.0
    false_positive: float = 500.0

    @property
    def sql(self) -> str:
        """The SQL expression for the business cost of a confusion matrix."""
        fn_cost, fp_cost = (literal(float(cost)) for cost in self)
        return f"{fn_cost} * false_negative + {fp_cost} * false_positive"

    @property
    def break_even_probability(self) -> float:
        """The calibrated default probability above which a review is cost-effective."""
        return self.false_positive / sum(self) if sum(self) > 0 else DEFAULT_THRESHOLD


DEFAULT_COSTS = Costs()


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a model name, a valid label and a valid probability."""
    require_columns(scores_df, (MODEL_NAME, SCORE, TARGET), "The score table")
    return scores_df.filter(
        f"{MODEL_NAME} IS NOT NULL AND {has_valid_label(TARGET)} AND {IS_VALID_SCORE}"
    )


def summarise_score_validity(scores_df: DataFrame) -> DataFrame:
    """Count scores by status: usable, or the reason for exclusion."""
    exclusion_reasons = {
        "no_model_name": f"{MODEL_NAME} IS NULL",
        "invalid_probability": f"({IS_VALID_SCORE}) IS NOT TRUE",
        "no_label": f"({has_valid_label(TARGET)}) IS NOT TRUE",
    }
    return aggregate_by(
        with_columns(scores_df, status=case_when(exclusion_reasons, "usable")),
        ["status"],
        row_count="count(*)",
    )


def confusion_aggregates(is_flagged: str, target: str = TARGET) -> dict[str, str]:
    """Return the aggregate expressions for the four confusion matrix counts."""
    cells = [(0, "NOT "), (0, ""), (1, "NOT "), (1, "")]
    count_exprs = (
        f"count_if({quoted(target)} = {label} AND {negation}({is_flagged}))"
        for label, negation in cells
    )
    return dict(zip(CONFUSION_COLUMNS, count_exprs, strict=True))


def with_rates(counts_df: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Add standard classification metrics and the business cost to confusion counts. Undefined rates are 0."""
    tn, fp, fn, tp = (f"double({name})" for name in CONFUSION_COLUMNS)
    total_count = f"{tn} + {fp} + {fn} + {tp}"
    recall = ratio(tp, f"{tp} + {fn}")
    specificity = ratio(tn, f"{tn} + {fp}")
    marginal_product = f"({tp} + {fp}) * ({tp} + {fn}) * ({tn} + {fp}) * ({tn} + {fn})"
    return with_columns(
        counts_df,
        accuracy=divide_or_zero(f"{tp} + {tn}", total_count),
        balanced_accuracy=f"coalesce(({recall} + {specificity}) / 2, {recall}, {specificity})",
        precision=divide_or_zero(tp, f"{tp} + {fp}"),
        recall=f"coalesce({recall}, 0)",
        specificity=f"coalesce({specificity}, 0)",
        f1=divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        mcc=divide_or_zero(f"{tp} * {tn} - {fp} * {fn}", f"sqrt({marginal_product})"),
        review_rate=divide_or_zero(f"{tp} + {fp}", total_count),
        business_cost=costs.sql,
    )


def compute_classification_metrics(
    scores_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = MODEL_AND_SPLIT,
    costs: Costs = DEFAULT_COSTS,
    score: str = SCORE,
    target: str = TARGET,
) -> DataFrame:
    """Compute confusion counts, rates and cost at one threshold. Specificity is null if there are no non-defaults."""
    counts_df = aggregate_by(
        scores_df,
        keys,
        **confusion_aggregates(f"{quoted(score)} >= {literal(threshold)}", target),
    )
    return with_columns(
        with_rates(counts_df, costs),
        specificity=ratio("true_negative", "true_negative + false_positive"),
    )


def melt_confusion_counts(
    counts_df: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Unpivot each confusion matrix into four rows."""
    cells = (
        {
            "actual": str(index // 2),
            "predicted": str(index % 2),
            "outcome": literal(name),
            "row_count": name,
        }
        for index, name in enumerate(CONFUSION_COLUMNS)
    )
    return explode_variants(counts_df, cells, *keys)


# The ROC and PR curves use cumulative counts of defaults (bad) and non-defaults (good) at each distinct score.
_BAD_AT_OR_ABOVE = "double(bad_total - bad_before)"
_GOOD_AT_OR_ABOVE = "double(good_total - good_before)"
_CURVE_AGGREGATES = {
    "row_count": "sum(bad + good)",
    "default_count": "sum(bad)",
    "roc_auc": ratio(
        "sum(bad * (good_before + double(good) / 2))", "double(sum(bad)) * sum(good)"
    ),
    "pr_auc": divide_or_zero(
        f"sum(bad * ({_BAD_AT_OR_ABOVE} / ({_BAD_AT_OR_ABOVE} + {_GOOD_AT_OR_ABOVE})))",
        "sum(bad)",
    ),
}
_CLASS_COUNTS = {"bad": "count_if(label = 1)", "good": "count_if(label = 0)"}


def compute_ranking_metrics(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_AND_SPLIT,
    score: str = SCORE,
    target: str = TARGET,
) -> DataFrame:
    """Compute exact ROC-AUC, average precision and Brier score, plus counts and rates at the default threshold."""
    values_df = select_columns(
        scores_df, *keys, value=f"{quoted(score)} + 0D", label=quoted(target)
    )
    is_flagged = f"value >= {literal(DEFAULT_THRESHOLD)}"
    metrics_df = aggregate_by(
        cumulative_counts(values_df, keys, **_CLASS_COUNTS),
        keys,
        **_CURVE_AGGREGATES,
        brier_score="sum(bad * pow(1 - value, 2) + good * pow(value, 2)) / sum(bad + good)",
        true_negative=f"sum(if({is_flagged}, 0, good))",
        false_positive=f"sum(if({is_flagged}, good, 0))",
        false_negative=f"sum(if({is_flagged}, 0, bad))",
        true_positive=f"sum(if({is_flagged}, bad, 0))",
    )
    return with_rates(metrics_df)


def compute_curve_metrics(
    counts_df: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Compute exact ROC-AUC and average precision from the `bad` and `good` counts per score `value`."""
    cumulative_df = cumulative_counts(counts_df, keys, bad="sum(bad)", good="sum(good)")
    return aggregate_by(cumulative_df, keys, **_CURVE_AGGREGATES, **aggregations)


def compute_margin_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute curve metrics, Brier score and log loss from log-odds, avoiding ties and overflow at extreme values."""

    def build_mean_loss_expr(positive_loss: str, negative_loss: str) -> str:
        return f"sum(bad * ({positive_loss}) + good * ({negative_loss})) / double(sum(bad + good))"

    softplus_correction = "log1p(exp(-abs(value)))"
    return compute_curve_metrics(
        counts_df,
        keys,
        brier_score=build_mean_loss_expr(
            "pow(1 + exp(value), -2)", "pow(1 + exp(-value), -2)"
        ),
        log_loss=build_mean_loss_expr(
            f"greatest(-value, 0) + {softplus_correction}",
            f"greatest(value, 0) + {softplus_correction}",
        ),
    )


def rank_models(metrics_df: DataFrame) -> DataFrame:
    """Add `selection_rank` to the validation rows from `compute_ranking_metrics` (one row per model and split)."""
    # Round so that floating-point summation order cannot break ties between equal models.
    order_by = f"round(pr_auc, 12) DESC, round(roc_auc, 12) DESC NULLS LAST, balanced_accuracy DESC, mcc DESC, {MODEL_NAME}"
    return with_columns(
        metrics_df,
        selection_rank=f"if({SPLIT} = {literal(VALIDATION)}, row_number() {over([SPLIT], order_by)}, NULL)",
    )


def compute_approx_ranking_metrics(
    scores_df: DataFrame,
    keys: Sequence[str],
    num_bins: int = 16_384,
    score: str = SCORE,
    target: str = TARGET,
) -> DataFrame:
    """Approximate ROC-AUC and average precision from score bins, within ROC_AUC_TOLERANCE and PR_AUC_TOLERANCE.

    Binning loses only the order within each bin, so the bin counts bound the error. Groups whose scores are
    too concentrated to meet the tolerances fall back to exact computation.
    """
    binned_df = select_columns(
        scores_df,
        *keys,
        value=quoted(score),
        label=quoted(target),
        bin=f"floor({quoted(score)} * {num_bins})",
    )
    counts_df = aggregate_by(
        binned_df, [*keys, "bin"], **_CLASS_COUNTS, mixed="min(value) < max(value)"
    )
    counts_df = with_columns(
        counts_df,
        **{
            f"{class_name}_before": f"sum({class_name}) {over(keys, 'bin')} - {class_name}"
            for class_name in _CLASS_COUNTS
        },
        **{
            f"{class_name}_total": f"sum({class_name}) {over(keys)}"
            for class_name in _CLASS_COUNTS
        },
    )
    max_precision = ratio(
        _BAD_AT_OR_ABOVE, f"{_BAD_AT_OR_ABOVE} + {_GOOD_AT_OR_ABOVE} - good"
    )
    min_precision = ratio(
        f"{_BAD_AT_OR_ABOVE} - bad + 1",
        f"{_BAD_AT_OR_ABOVE} - bad + 1 + {_GOOD_AT_OR_ABOVE}",
    )
    roc_error_bound = divide_or_zero(
        "sum(bad * (good / 2)) FILTER (WHERE mixed)", "double(sum(bad)) * sum(good)"
    )
    pr_error_bound = divide_or_zero(
        f"sum(bad * ({max_precision} - {min_precision})) FILTER (WHERE mixed)",
        "sum(bad)",
    )
    is_within_tolerance = f"{roc_error_bound} < {ROC_AUC_TOLERANCE} AND {pr_error_bound} < {PR_AUC_TOLERANCE}"
    estimates_df = checkpoint(
        aggregate_by(
            counts_df, keys, **_CURVE_AGGREGATES, close_enough=is_within_tolerance
        )
    )

    result_dfs = [estimates_df.filter("close_enough")]
    fallback_keys_df = select_columns(estimates_df.filter("NOT close_enough"), *keys)
    if not fallback_keys_df.isEmpty():
        result_dfs.append(
            compute_ranking_metrics(
                join_lookup(scores_df, fallback_keys_df, keys), keys, score, target
            )
        )
    return select_columns(
        stack(result_dfs),
        *keys,
        "row_count",
        "default_count",
        approx_roc_auc="roc_auc",
        approx_pr_auc="pr_auc",
    )


def find_weak_segments(
    scores_df: DataFrame,
    records_df: DataFrame,
    segments: Sequence[str],
    threshold: float = OPERATING_THRESHOLD,
    min_rows: int = MIN_SEGMENT_ROWS,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Compute each model's errors overall and per segment with at least `min_rows` rows, and flag its worst segment."""
    # Pre-aggregate scores per record so that frequently scored records cannot skew the join.
    aggregations = confusion_aggregates(f"{SCORE} >= {literal(threshold)}") | {
        "scores": "count(*)",
        "mass": f"sum({SCORE})",
    }
    scored_df = aggregate_by(scores_df, [row_id, MODEL_NAME], **aggregations).join(
        select_columns(records_df, row_id, *segments), row_id, "left"
    )
    long_df = melt_segments(
        with_columns(scored_df, overall="'overall'"),
        ["overall", *segments],
        MODEL_NAME,
        *aggregations,
    )
    metrics_df = aggregate_by(
        long_df,
        [MODEL_NAME, *SEGMENT_KEYS],
        row_count="sum(scores)",
        average_score="sum(mass) / sum(scores)",
        observed_default_rate="sum(true_positive + false_negative) / sum(scores)",
        review_rate="sum(true_positive + false_positive) / sum(scores)",
        false_positive_share="sum(false_positive) / sum(scores)",
        false_negative_share="sum(false_negative) / sum(scores)",
    )
    metrics_df = checkpoint(
        metrics_df.filter(f"row_count >= {min_rows} OR segment_column = 'overall'")
    )
    sort_key = "struct(-false_negative_share AS missed, segment_column, segment_value)"
    worst_segments_df = aggregate_by(metrics_df, [MODEL_NAME], worst=f"min({sort_key})")
    return with_columns(
        join_lookup(metrics_df, worst_segments_df, [MODEL_NAME]),
        is_worst=f"{sort_key} = worst",
    ).drop("worst")
