"""Score drift attribution: decompose the change in mean log-odds across the model's feature columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.explanations.attribution import inputs_by_column, names_of
from lendgauge.functions.numbers import flag, balanced_sum
from lendgauge.functions.syntax import array_of, literal, over
from lendgauge.models.inputs import CONTRIBUTIONS_COLUMN, ModelInput
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.joins import LookupTable
from lendgauge.schema import EXPOSURE, OPERATING_THRESHOLD
from lendgauge.session import checkpoint


def _double_array(exprs: Sequence[str]) -> str:
    return f"cast({array_of(exprs)} AS array<double>)"


def compute_score_shifts(
    contributions_df: DataFrame,
    inputs: Sequence[ModelInput],
    period_col: str,
    baseline_condition: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compare each feature's mean effect with its baseline mean, for each non-null value of `period_col`.

    A period's effect shifts sum to its margin shift. `extra_reviews` and `extra_exposure` are the net count and
    exposure that would leave the review queue if the feature's shift were subtracted from every margin in the period.
    The result is empty if there are no baseline rows.
    """
    column_inputs = inputs_by_column(inputs)
    effects = _double_array(
        [
            balanced_sum([f"{CONTRIBUTIONS_COLUMN}[{index}]" for index in indices])
            for indices in column_inputs.values()
        ]
    )
    filtered_df = contributions_df.filter(
        f"{period_col} IS NOT NULL OR {baseline_condition}"
    )
    effects_df = checkpoint(
        select_columns(
            filtered_df,
            period_col,
            "margin",
            EXPOSURE,
            in_baseline=baseline_condition,
            effects=effects,
        )
    )
    period_df = effects_df.filter(f"{period_col} IS NOT NULL")

    mean_effects = _double_array(
        [f"avg(effects[{index}])" for index in range(len(column_inputs))]
    )
    baseline = aggregate_by(
        effects_df.filter("in_baseline"), margin="avg(margin)", effects=mean_effects
    ).first()
    means_df = aggregate_by(
        period_df if baseline.margin is not None else period_df.limit(0),
        [period_col],
        means=mean_effects,
        usual=_double_array([literal(effect) for effect in baseline.effects]),
        margin_shift=f"avg(margin) - {literal(baseline.margin)}",
    )
    shift_lookup = LookupTable(
        with_columns(
            means_df, shifts="zip_with(means, usual, (mean, base) -> mean - base)"
        ),
        [period_col],
    )

    def review_flag(margin: str) -> str:
        return flag(f"1 / (1 + exp(-({margin}))) >= {literal(threshold)}")

    exploded_df = shift_lookup.join(
        period_df.select(period_col, "margin", EXPOSURE)
    ).selectExpr(period_col, "margin", EXPOSURE, "posexplode(shifts) AS (place, shift)")
    review_impact_df = aggregate_by(
        with_columns(
            exploded_df,
            extra=f"{review_flag('margin')} - {review_flag('margin - shift')}",
        ),
        [period_col, "place"],
        row_count="count(*)",
        extra_reviews="sum(extra)",
        extra_exposure=f"sum(extra * coalesce({EXPOSURE}, 0D))",
    )
    # Columns are sorted by name. Round so that floating-point summation order cannot break a tie.
    rank_expr = f"row_number() {over([period_col], 'round(abs(shifts[place]), 12) DESC, place')}"
    return select_columns(
        shift_lookup.join_even(review_impact_df),
        period_col,
        raw_feature=f"{names_of(list(column_inputs))}[place]",
        row_count="row_count",
        mean_effect="means[place]",
        baseline_effect="usual[place]",
        effect_shift="shifts[place]",
        margin_shift="margin_shift",
        shift_rank=rank_expr,
        extra_reviews="extra_reviews",
        extra_exposure="extra_exposure",
    )
