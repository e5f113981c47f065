"""Model validation jobs: champion/challenger comparison, fairness audit, backtesting and score recalibration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.numbers import has_valid_label
from lendgauge.functions.syntax import case_when, literal, is_in
from lendgauge.models.saved import load_model_and_records
from lendgauge.models.training import fit, prepare, run_record
from lendgauge.operators import comparison, recalibration, thresholds
from lendgauge.operators.fairness import compute_group_fairness
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    combine_by_key,
    stack,
    aggregate_by,
    create_small_df,
)
from lendgauge.operators.metrics import (
    RANKING_METRIC_COLUMNS,
    IS_VALID_SCORE,
    compute_ranking_metrics,
)
from lendgauge.operators.policy import MODEL_FEATURES, build_usage_policy
from lendgauge.operators.recalibration import CALIBRATED_SCORE
from lendgauge.operators.segments import PROXY_SEGMENTS
from lendgauge.plans.training import CANDIDATES, FULL_SEARCH, PREDICTIONS, TrainingPlan
from lendgauge.schema import (
    HELD_OUT_SPLITS,
    MODEL_NAME,
    OPERATING_THRESHOLD,
    ROW_ID,
    SCORE,
    SCORE_ID,
    SPLIT,
    TARGET,
    TEST,
    VALIDATION,
)
from lendgauge.session import map_concurrently, checkpoint
from lendgauge.sources.run_log import log_runs
from lendgauge.sources.store import Store, checkpoint_columnar
from lendgauge.sources.tables import (
    MODEL_SCORES,
    load_engineered_book,
    load_labelled_scores,
    read_table,
)

_TEST_QUARTER = "test_quarter"


def review_challengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each challenger with the champion on the same test records: AUC, significance, swap sets and cost."""
    scores = load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS)
    operating_points = checkpoint(
        thresholds.operating_points(thresholds.threshold_grid(scores))
    )
    champion = thresholds.first_choice(operating_points).model_name
    decisions = checkpoint(
        comparison.get_latest_decisions(
            scores.filter(f"{SPLIT} = {literal(TEST)}"), operating_points
        )
    )
    pairs = checkpoint(comparison.pair_with_champion(decisions, champion))

    challengers = select_columns(
        operating_points.filter("operational_rank > 1"),
        MODEL_NAME,
        champion_model=f"string({literal(champion)})",
    )
    swap_sets = comparison.compute_swap_sets(pairs)
    auc_tests = comparison.paired_auc_test(pairs)
    metrics_df = combine_by_key([MODEL_NAME], challengers, auc_tests, swap_sets).fillna(
        0, swap_sets.columns[1:]
    )
    reordered_df = metrics_df.select(
        *challengers.columns,
        "paired_count",
        *auc_tests.columns[1:],
        *swap_sets.columns[2:],
    )
    comparison_df = checkpoint(
        reordered_df.withColumnRenamed(MODEL_NAME, "challenger_model")
    )

    champion_count = decisions.filter(f"{MODEL_NAME} = {literal(champion)}").count()
    record_counts = aggregate_by(
        select_columns(decisions, challenger_model=MODEL_NAME),
        ["challenger_model"],
        records="count(*)",
    )
    unpaired_counts = select_columns(
        comparison_df.join(record_counts, "challenger_model", "left"),
        "challenger_model",
        challenger_unpaired="coalesce(records, 0) - paired_count",
        champion_unpaired=f"{champion_count} - paired_count",
    )
    with Store(spark, output_dir, "challengers").draft() as store:
        return store.write_all(
            comparison=lambda: comparison_df, unpaired=lambda: unpaired_counts
        )["comparison"]


def audit_fairness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compare the saved model's flag and error rates for each sensitive group against the largest group."""
    model, records = load_model_and_records(spark, data_dir)
    scored_df = checkpoint(model.score(records).select(*PROXY_SEGMENTS, TARGET, SCORE))
    is_model_input = is_in(
        "feature", (model_input.column for model_input in model.inputs)
    )
    with Store(spark, output_dir, "fairness").draft() as store:
        return store.write_all(
            groups=lambda: compute_group_fairness(scored_df, threshold=threshold),
            sensitive_inputs=lambda: with_columns(
                build_usage_policy(spark, PROXY_SEGMENTS), read_by_model=is_model_input
            ),
        )["groups"]


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's scores with a monotonic map fitted on validation data, and evaluate on test data."""
    with Store(spark, output_dir, "recalibration").draft() as store:
        score_log = read_table(spark, data_dir, MODEL_SCORES).select(
            SCORE_ID, MODEL_NAME, SPLIT, SCORE, TARGET
        )
        exclusion_rules = {
            "no_model_name": f"{MODEL_NAME} IS NULL",
            "invalid_probability": f"({IS_VALID_SCORE}) IS NOT TRUE",
        }
        score_log = checkpoint(
            with_columns(score_log.distinct(), reason=case_when(exclusion_rules))
        )
        valid_scores = score_log.filter("reason IS NULL").drop("reason")

        def filter_labelled_split(df: DataFrame, split: str) -> DataFrame:
            return df.filter(
                f"{SPLIT} = {literal(split)} AND {has_valid_label(TARGET)}"
            )

        calibration_maps = store.write(
            "maps",
            recalibration.fit_calibration_maps(
                filter_labelled_split(valid_scores, VALIDATION)
            ),
        )
        calibrated_df = store.write(
            "calibrated_scores",
            recalibration.apply_calibration_maps(valid_scores, calibration_maps),
        )
        metric_exprs = {}
        for stage, score_column in (("before", SCORE), ("after", CALIBRATED_SCORE)):
            metric_exprs[f"brier_score_{stage}"] = (
                f"avg(pow({score_column} - {TARGET}, 2))"
            )
            metric_exprs[f"calibration_gap_{stage}"] = f"avg({score_column} - {TARGET})"
        store.write_all(
            left_out=lambda: score_log.filter("reason IS NOT NULL"),
            unfitted_models=lambda: calibrated_df.filter(f"{CALIBRATED_SCORE} IS NULL")
            .select(MODEL_NAME)
            .distinct(),
            test_calibration=lambda: aggregate_by(
                filter_labelled_split(calibrated_df, TEST), [MODEL_NAME], **metric_exprs
            ),
        )
        return calibrated_df.drop(TARGET)


def _get_backtest_quarters(df: DataFrame) -> list[tuple[date, int, int, int, int]]:
    """Return the quarters whose prior data contains both classes, with train and test row and default counts."""
    quarters = []
    train_rows = train_defaults = 0
    for quarter, test_rows, test_defaults in sorted(
        aggregate_by(df, [_TEST_QUARTER], n="count(*)", bad=f"sum({TARGET})").collect()
    ):
        if 0 < train_defaults < train_rows:
            quarters.append(
                (quarter, train_rows, train_defaults, test_rows, test_defaults)
            )
        train_rows = train_rows + test_rows
        train_defaults = train_defaults + test_defaults
    return quarters


def backtest_by_quarter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: str = "logistic",
    plan: TrainingPlan = FULL_SEARCH,
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each quarter with a baseline model fitted on all prior records."""
    settings = plan.baselines[learner]
    preprocessing_style = CANDIDATES[learner]
    labelled_df = load_engineered_book(spark, data_dir).filter(
        f"reported_at IS NOT NULL AND {has_valid_label(TARGET)}"
    )
    labelled_df = with_columns(
        labelled_df, **{_TEST_QUARTER: "trunc(date(reported_at), 'quarter')"}
    )
    features_df = checkpoint_columnar(
        select_columns(labelled_df, ROW_ID, TARGET, *MODEL_FEATURES, _TEST_QUARTER)
    )
    quarters = _get_backtest_quarters(features_df)

    def fit_and_score_quarter(quarter: date) -> DataFrame:
        model = fit(
            settings,
            prepare(
                features_df.filter(features_df[_TEST_QUARTER] < quarter),
                MODEL_FEATURES,
                [preprocessing_style],
            )[preprocessing_style],
        )
        return model.score(features_df.filter(features_df[_TEST_QUARTER] == quarter))

    quarterly_scores = map_concurrently(
        spark, fit_and_score_quarter, [quarter for quarter, *_ in quarters]
    ).values()
    scores = stack(
        [
            with_columns(features_df.limit(0), **{SCORE: "double(NULL)"}),
            *quarterly_scores,
        ]
    )
    schema = f"{_TEST_QUARTER} date, train_rows bigint, train_defaults bigint, test_rows bigint, test_defaults bigint"
    with Store(spark, output_dir, "backtest").draft() as store:
        scores = store.write(
            PREDICTIONS,
            scores.select(_TEST_QUARTER, ROW_ID, TARGET, SCORE, "interest_rate"),
        )
        interest_rate_metrics = compute_ranking_metrics(
            scores.filter("interest_rate IS NOT NULL"),
            [_TEST_QUARTER],
            score="interest_rate",
        )
        metrics_df = combine_by_key(
            [_TEST_QUARTER],
            create_small_df(spark, quarters, schema),
            compute_ranking_metrics(scores, [_TEST_QUARTER]).select(
                _TEST_QUARTER, *RANKING_METRIC_COLUMNS
            ),
            select_columns(
                interest_rate_metrics, _TEST_QUARTER, rate_roc_auc="roc_auc"
            ),
        )
        metrics_df = store.write("quarters", metrics_df)
        results = (
            row.asDict() | {_TEST_QUARTER: row[_TEST_QUARTER].isoformat()}
            for row in metrics_df.collect()
        )
        log_runs(
            store,
            [
                run_record(f"{learner}_{result[_TEST_QUARTER]}", settings, result)
                for result in results
            ],
        )
    return metrics_df
