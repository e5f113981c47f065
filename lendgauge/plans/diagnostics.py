"""Diagnostics for the saved model: overfitting by tree count and score shift attribution."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.explanations.shift import compute_score_shifts
from lendgauge.functions.numbers import has_valid_label
from lendgauge.functions.syntax import literal, month_start, is_in
from lendgauge.models.risk_model import RiskModel
from lendgauge.models.saved import build_model_from_nodes, load_model_and_records
from lendgauge.models.submodels import booster_stages, score_counts
from lendgauge.models.training import SPLITS
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.metrics import RANKING_METRIC_COLUMNS, compute_margin_metrics
from lendgauge.schema import OPERATING_THRESHOLD, SPLIT, TARGET, TEST, VALIDATION
from lendgauge.session import checkpoint
from lendgauge.sources.store import Store

OVERFITTING = "overfitting"

_BEST_STAGE = "best_stage"


def compute_stage_metrics(model: RiskModel, labelled_records: DataFrame) -> DataFrame:
    """Compute exact metrics per split and boosting stage (`tree_count`). Each tree is traversed once."""
    ensemble = model.predictor.ensemble
    stages = booster_stages(ensemble, range(1, len(ensemble.roots) + 1))
    counts = score_counts(model.encoder.encode(labelled_records), stages, [SPLIT])
    metric_cols = {
        name: name for name in ("row_count", *RANKING_METRIC_COLUMNS, "log_loss")
    }
    return select_columns(
        compute_margin_metrics(counts, [SPLIT, "submodel"]),
        SPLIT,
        tree_count="submodel + 1",
        **metric_cols,
    )


def load_best_stage(store: Store, records: DataFrame) -> RiskModel:
    """Load the truncated model saved by `diagnose_overfitting`, matched to the engineered columns of `records`."""
    return build_model_from_nodes(store.current().read(f"{_BEST_STAGE}/nodes"), records)


def diagnose_overfitting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each boosting stage of the saved model on every split, and save the model truncated to the best stage.

    The best stage has the highest average precision on the validation split, with ties broken by fewest trees.
    """
    model, records = load_model_and_records(spark, data_dir)
    metrics = checkpoint(
        compute_stage_metrics(
            model,
            records.filter(f"{is_in(SPLIT, SPLITS)} AND {has_valid_label(TARGET)}"),
        )
    )
    validation_metrics = metrics.filter(f"{SPLIT} = {literal(VALIDATION)}")
    (best_tree_count,) = aggregate_by(
        validation_metrics,
        best="max_by(tree_count, struct(round(pr_auc, 12), -tree_count))",
    ).first()
    with Store(spark, output_dir, OVERFITTING).draft() as store:
        if best_tree_count is not None:
            model.predictor.first(best_tree_count).save(store.within(_BEST_STAGE))
        return store.write(
            "stages",
            with_columns(metrics, is_best=f"tree_count <=> {literal(best_tree_count)}"),
        )


def explain_score_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Attribute each month's shift in the saved model's mean log-odds and review volume to its drivers.

    The baseline is the test split. A rerun overwrites only the partitions for months present in the input.
    """
    model, records = load_model_and_records(spark, data_dir)
    explained = with_columns(
        model.explain(records), report_month=month_start("reported_at")
    )
    shifts = checkpoint(
        compute_score_shifts(
            explained,
            model.inputs,
            "report_month",
            f"{SPLIT} = {literal(TEST)}",
            threshold,
        )
    )
    Store(spark, output_dir, "score_shift").replace_partitions(
        "drivers", shifts, ["report_month"]
    )
    return shifts
