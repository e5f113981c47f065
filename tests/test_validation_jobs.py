"""Test the monitoring, recalibration and backtest jobs against reference calculations."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from lendgauge.errors import MissingInputError
from lendgauge.operators.frames import create_small_df
from lendgauge.operators.recalibration import CALIBRATED_SCORE, fit_calibration_maps
from lendgauge.operators.segments import PROXY_SEGMENTS
from lendgauge.plans import model_monitoring, validation
from lendgauge.schema import SCORE
from lendgauge.sources.store import Store
from tests.support import (
    make_loan_book,
    column,
    connect_duckdb,
    index_by_key,
    load_pandas_book,
    published,
    roc_auc,
    same,
)

pytestmark = pytest.mark.background


def write_rate_model(spark, output_dir):
    """Write a model that flags exactly the loans with an interest rate of 15 or more."""
    nodes = [(1, 1, False, "numeric__interest_rate", 15.0, True, 2, 0.0)]
    nodes += [
        (1, 2, True, "", 0.0, False, 1, -1.0),
        (1, 3, True, "", 0.0, False, 1, 1.0),
    ]
    schema = "tree_id bigint, node_number int, is_leaf boolean, feature string, threshold double, missing_left boolean"
    create_small_df(
        spark, nodes, f"{schema}, cover bigint, leaf_value double"
    ).write.parquet(f"{output_dir}/tree_nodes.parquet")


def test_injected_drift_breaches_limits_and_stable_months_do_not(spark, tmp_path):
    def make_loans(month, split, *specs):
        base_fields = {"reported_at": datetime(2025, month, 9), "split": split}
        return [
            base_fields | {"interest_rate": rate, "defaulter": label}
            for n, rate, label in specs
            for _ in range(n)
        ]

    stable = [
        (1, None, 0),
        (3, 5.0, 0),
        (3, 10.0, 0),
        (1, 10.0, 1),
        (1, 20.0, 0),
        (1, 20.0, 1),
    ]
    drifted = [(1, None, None), (1, None, 1), (7, 20.0, 0), (1, 20.0, 1)]
    loans_df = make_loan_book(
        spark,
        make_loans(3, "unused", *drifted)
        + make_loans(1, "train", *stable)
        + make_loans(2, "test", *stable),
    )
    loans_df.write.parquet(f"{tmp_path}/loan_book.parquet")
    update_df = loans_df.where("row_id = 1").drop("defaulter")
    update_df.selectExpr(
        "*", "1L AS update_id", "1L AS defaulter", "loaded_at AS observed_at"
    ).write.parquet(f"{tmp_path}/outcome_updates.parquet")
    with pytest.raises(MissingInputError, match="tree_nodes"):
        model_monitoring.monitor_model(spark, str(tmp_path))
    write_rate_model(spark, tmp_path)

    actual = index_by_key(
        model_monitoring.monitor_model(spark, str(tmp_path), str(tmp_path)),
        "report_month",
        "metric",
    )
    assert len(actual) == 18
    assert {
        (month.month, row.status)
        for (month, metric), row in actual.items()
        if metric != "score_psi"
    } == {
        (1, "within_limit"),
        (2, "within_limit"),
        (3, "breach"),
    }
    march_metrics = {
        metric: row[3:7]
        for (month, metric), row in actual.items()
        if month == date(2025, 3, 1)
    }
    assert same(march_metrics["review_rate"], (0.8, 0.2, 0.25, 0.3))
    assert same(march_metrics["recall"], (1 / 3, 0.5, 0.45, 0.4))
    assert same(march_metrics["precision"], (1 / 8, 0.5, 0.47, 0.45))
    assert same(march_metrics["missingness"], (0.2, 0.1, 0.125, 0.15))
    # The baseline's median score equals its minimum, so all scores fall into one bucket.
    assert same(march_metrics["score_psi"], (0.0, None, 0.1, 0.25))
    assert (
        len(
            pd.read_parquet(published(tmp_path / "model_monitoring") / "alerts").dropna(
                subset="follow_up"
            )
        )
        == 5
    )


def test_monitoring_rerun_overwrites_results_and_alerts_for_input_months_only(
    spark, tmp_path
):
    def run_monitoring(scores_by_month):
        rows = [
            ("test" if month == 1 else "unused", p, 0, datetime(2025, month, 9))
            for month, p in scores_by_month
        ]
        scored_df = create_small_df(
            spark,
            rows,
            f"split string, {SCORE} double, label int, reported_at timestamp_ntz",
        )
        model_monitoring.run(
            scored_df, [], Store(spark, tmp_path, "monitoring"), threshold=0.5
        )
        return published(tmp_path / "monitoring")

    def read_review_rates(version_dir, table_name):
        pdf = pd.read_parquet(version_dir / table_name).query("metric == 'review_rate'")
        return sorted(
            (month.month, rate)
            for month, rate in zip(pdf.report_month, pdf.kpi_value, strict=True)
        )

    baseline = [(1, 0.1), (1, 0.9)]
    first_run = run_monitoring([*baseline, (2, 0.9), (3, 0.9)])
    second_run = run_monitoring([*baseline, (3, 0.1)])
    assert read_review_rates(second_run, "results") == [(1, 0.5), (2, 1.0), (3, 0.0)]
    assert read_review_rates(second_run, "alerts") == [(2, 1.0)]
    assert read_review_rates(first_run, "alerts") == [(2, 1.0), (3, 1.0)]


def test_recalibration_matches_sequential_isotonic_regression(
    spark, data_dir, tmp_path
):
    score_log = (
        pd.read_parquet(f"{data_dir}/model_scores.parquet")
        .drop_duplicates("score_id")
        .set_index("score_id")
    )
    score_log = score_log[score_log.model_name.notna() & score_log[SCORE].between(0, 1)]
    actual = (
        validation.recalibrate_scores(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("score_id")
    )
    assert sorted(actual.index) == sorted(score_log.index)

    for _, model_scores in score_log.groupby("model_name"):
        calibration_set = model_scores.query(
            "split == 'validation' and defaulter in (0, 1)"
        )
        score_counts = calibration_set.groupby(SCORE).defaulter.agg(["sum", "size"])
        blocks = []
        for default_count, row_count in score_counts.to_numpy():
            blocks.append(np.array([default_count, row_count, 1]))
            while (
                len(blocks) > 1
                and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]
            ):
                blocks.append(blocks.pop() + blocks.pop())
        fitted_rates = [
            default_count / row_count
            for default_count, row_count, width in blocks
            for _ in range(int(width))
        ]
        expected = (
            np.interp(model_scores[SCORE], score_counts.index, fitted_rates)
            if fitted_rates
            else np.nan
        )
        assert np.allclose(
            actual[CALIBRATED_SCORE][model_scores.index], expected, equal_nan=True
        )


def test_recalibration_pools_across_partitions_and_preserves_increasing_rates(spark):
    scores_df = spark.range(4000).selectExpr("id", f"id / 4000 AS {SCORE}")
    decreasing_df = scores_df.selectExpr(
        "'falling' AS model_name", SCORE, "bigint(id < 1000) AS defaulter"
    )
    increasing_df = scores_df.selectExpr(
        "'rising' AS model_name", SCORE, "bigint(id >= 1000) AS defaulter"
    )
    maps = (
        fit_calibration_maps(decreasing_df.union(increasing_df))
        .select("model_name", "low", "row_count", "rate")
        .collect()
    )
    assert sorted(maps) == [
        ("falling", 0.0, 4000, 0.25),
        ("rising", 0.0, 1000, 0.0),
        ("rising", 0.25, 3000, 1.0),
    ]


def test_backtest_trains_on_prior_quarters_and_metrics_match_stored_predictions(
    spark, data_dir, tmp_path
):
    book = (
        load_pandas_book(data_dir)
        .query("defaulter in (0, 1)")
        .dropna(subset="reported_at")
    )
    report_quarters = book.reported_at.dt.to_period("Q").dt.start_time.dt.date
    actual = index_by_key(
        validation.backtest_by_quarter(spark, data_dir, str(tmp_path)), "test_quarter"
    )
    predictions = pd.read_parquet(published(tmp_path / "backtest") / "predictions")
    assert sorted(actual) == sorted(set(report_quarters))[1:]
    for quarter, row in actual.items():
        train_pdf = book[report_quarters < quarter]
        test_pdf = predictions[predictions.test_quarter == quarter]
        assert sorted(test_pdf.row_id) == sorted(
            book.row_id[report_quarters == quarter]
        )
        assert row[1:5] == (
            len(train_pdf),
            train_pdf.defaulter.sum(),
            len(test_pdf),
            test_pdf.defaulter.sum(),
        )
        assert same(row.roc_auc, roc_auc(test_pdf.defaulter, test_pdf[SCORE]))
    assert (
        np.mean(
            [
                row.roc_auc - row.rate_roc_auc
                for row in actual.values()
                if row.train_rows >= 5000
            ]
        )
        > 0
    )
    assert pd.read_parquet(tmp_path / "experiments/run_log").run_id.nunique() == len(
        actual
    )
