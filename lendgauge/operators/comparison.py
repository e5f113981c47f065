"""Champion-challenger comparison on records scored by both models."""

from pyspark.sql import DataFrame

from lendgauge.functions.distributions import normal_p_value
from lendgauge.functions.numbers import ratio
from lendgauge.functions.syntax import literal
from lendgauge.operators.frames import with_columns, melt, select_columns, aggregate_by
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.metrics import DEFAULT_COSTS, Costs
from lendgauge.operators.ordering import with_average_ranks, get_last_per_key
from lendgauge.schema import MODEL_NAME, ROW_ID, SCORE, SCORE_ID, TARGET

MODEL_ROLES = ("champion", "challenger")


def get_latest_decisions(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the latest score per record for each model in `thresholds`, flagged if at or above its `threshold`."""
    latest_scores = get_last_per_key(
        scores.select(MODEL_NAME, ROW_ID, SCORE_ID, TARGET, SCORE),
        [MODEL_NAME, ROW_ID],
        SCORE_ID,
    )
    joined = join_lookup(
        latest_scores, thresholds.select(MODEL_NAME, "threshold"), [MODEL_NAME]
    )
    return select_columns(
        joined,
        MODEL_NAME,
        ROW_ID,
        TARGET,
        score=f"{SCORE} + 0D",
        flagged=f"{SCORE} >= threshold",
    )


def pair_with_champion(decisions: DataFrame, champion: str | None) -> DataFrame:
    """Join each challenger's decisions to the champion's on row ID and label."""
    operators = {"champion": "=", "challenger": "!="}
    champion_df, challengers_df = (
        decisions.filter(
            f"{MODEL_NAME} {operators[role]} {literal(champion)}"
        ).withColumnsRenamed({"score": role, "flagged": f"{role}_flags"})
        for role in MODEL_ROLES
    )
    return challengers_df.join(champion_df.drop(MODEL_NAME), [ROW_ID, TARGET])


def compute_swap_sets(pairs: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """For each challenger, count records flagged for review by only one of the two models and compute the cost difference."""
    swap_conditions = {
        "swap_in": "challenger_flags > champion_flags",
        "swap_out": "challenger_flags < champion_flags",
    }
    count_aggs = {}
    for name, condition in swap_conditions.items():
        count_aggs |= {
            f"{name}_count": f"count_if({condition})",
            f"{name}_defaults": f"count_if({condition} AND {TARGET} = 1)",
        }
    error_deltas = with_columns(
        aggregate_by(pairs, [MODEL_NAME], paired_count="count(*)", **count_aggs),
        false_negative="swap_out_defaults - swap_in_defaults",
        false_positive="(swap_in_count - swap_in_defaults) - (swap_out_count - swap_out_defaults)",
    )
    return select_columns(
        error_deltas, MODEL_NAME, "paired_count", *count_aggs, cost_difference=costs.sql
    )


def paired_auc_test(pairs: DataFrame) -> DataFrame:
    """Compute both ROC-AUCs for each champion-challenger pair and run DeLong's test on their difference.

    A score's overall average rank minus its average rank within its class gives its placement: the number of
    records in the other class with a lower score, with ties counting as half.
    """
    scores = melt(
        pairs,
        {role: role for role in MODEL_ROLES},
        ("side", "value"),
        MODEL_NAME,
        ROW_ID,
        bad=f"{TARGET} = 1",
    )
    ranks = with_average_ranks(
        scores,
        [MODEL_NAME, "side"],
        ROW_ID,
        {"of_all": "true", "of_bad": "bad", "of_good": "NOT bad"},
    )
    placement_aggs = {
        role: f"max(of_all - if(bad, of_bad, of_good)) FILTER (WHERE side = '{role}')"
        for role in MODEL_ROLES
    }
    placements = with_columns(
        aggregate_by(ranks, [MODEL_NAME, ROW_ID, "bad"], **placement_aggs),
        gap="challenger - champion",
    )
    class_stats = aggregate_by(
        placements,
        [MODEL_NAME, "bad"],
        n="count(*)",
        **{role: f"sum({role})" for role in MODEL_ROLES},
        # Force the variance to zero when all gaps are equal, since floating-point error can leave it non-zero.
        spread="count(*) * var_samp(gap) * int(min(gap) < max(gap))",
    )
    pair_count_expr = "(double(sum(if(bad, n, 0))) * sum(if(bad, 0, n)))"
    auc_stats = aggregate_by(
        class_stats,
        [MODEL_NAME],
        **{
            f"{role}_auc": ratio(f"sum(if(bad, {role}, 0))", pair_count_expr)
            for role in MODEL_ROLES
        },
        auc_standard_error=f"if(count(spread) = 2, {ratio('sqrt(sum(spread))', pair_count_expr)}, NULL)",
    )
    return with_columns(
        auc_stats,
        p_value=normal_p_value(
            ratio("abs(challenger_auc - champion_auc)", "auc_standard_error")
        ),
    )
