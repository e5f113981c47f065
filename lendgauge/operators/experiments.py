"""Experiment comparison and ranking from a run log."""

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import literal
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.ordering import with_row_numbers, slice_by_range

_RANK_ORDER = ("unscored", "shortfall", "experiment_id")


def rank_experiments(
    run_log_df: DataFrame,
    corrupt_runs_df: DataFrame,
    score_field: str,
    param_prefix: str,
) -> DataFrame:
    """Return each experiment's rank, its best and latest scored runs, and the parameters that differ between them.

    A run is scored if `score_field` is numeric. Score ties go to the lowest run_id, and timestamp ties to the highest.
    """
    is_param = f"startswith(field, {literal(param_prefix)})"
    runs_df = aggregate_by(
        run_log_df,
        ["experiment_id", "run_id", "timestamp_utc"],
        score=f"max(number_value) FILTER (WHERE field = {literal(score_field)})",
        params=f"collect_list(struct(field, number_value, text_value)) FILTER (WHERE {is_param})",
    )

    def build_top_run_expr(order_by: str) -> str:
        return f"max_by(struct(run_id, score, params), struct({order_by})) FILTER (WHERE score IS NOT NULL)"

    count_exprs = {
        "run_count": "count(*)",
        "corrupt_count": "count(corrupt)",
        "scored_count": "count(score)",
    }
    summary_df = aggregate_by(
        stack(
            [runs_df, select_columns(corrupt_runs_df, "experiment_id", corrupt="true")]
        ),
        ["experiment_id"],
        **count_exprs,
        best=build_top_run_expr("score, ~run_id"),
        latest=build_top_run_expr("timestamp_utc, run_id"),
    )
    param_diff_expr = "array_except(concat(best.params, latest.params), array_intersect(best.params, latest.params))"
    experiments_df = select_columns(
        summary_df,
        "experiment_id",
        *count_exprs,
        best_run_id="best.run_id",
        best_pr_auc="best.score",
        latest_run_id="latest.run_id",
        latest_pr_auc="latest.score",
        changed_params=f"sort_array(array_distinct({param_diff_expr}.field))",
        unscored="best IS NULL",
        shortfall="-best.score",
    )
    ranked_df = with_row_numbers(
        slice_by_range(experiments_df, _RANK_ORDER), [], _RANK_ORDER, "experiment_rank"
    )
    return with_columns(
        ranked_df, experiment_rank="if(unscored, NULL, int(experiment_rank))"
    ).drop("unscored", "shortfall")
