"""Check the saved model's staged metrics, permutation importance and score shifts against brute-force references."""

import shutil
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from lendgauge.errors import MissingInputError
from lendgauge.models.saved import load_model_and_records
from lendgauge.plans.diagnostics import (
    OVERFITTING,
    diagnose_overfitting,
    explain_score_shift,
    load_best_stage,
)
from lendgauge.reports.explanations import permutation_importance
from lendgauge.sources.store import Store
from tests.support import average_precision, make_loan_book, index_by_key, roc_auc, same

pytestmark = pytest.mark.background


def probability(margins):
    return 1 / (1 + np.exp(-margins))


def reference_metrics(labels, margins):
    brier_score = float(np.mean((probability(margins) - labels) ** 2))
    return roc_auc(labels, margins), average_precision(labels, margins), brier_score


def test_saved_best_stage_reproduces_its_validation_metrics(spark, small_dir, tmp_path):
    stages = (
        diagnose_overfitting(spark, small_dir, str(tmp_path))
        .where("split = 'validation'")
        .collect()
    )
    (best,) = (stage for stage in stages if stage.is_best)
    assert best.pr_auc == max(stage.pr_auc for stage in stages) and len(stages) == 48

    _, records = load_model_and_records(spark, small_dir, "validation")
    model = load_best_stage(Store(spark, tmp_path, OVERFITTING), records)
    scored = (
        model.score(records.where("defaulter IN (0, 1)"))
        .select("defaulter", "margin")
        .toArrow()
        .to_pandas()
    )
    assert len(model.predictor.ensemble.roots) == best.tree_count
    assert same(best[3:6], reference_metrics(scored.defaulter, scored.margin))


def test_diagnostics_handle_constant_features_and_missing_splits(
    spark, small_dir, tmp_path
):
    def write_single_split_dataset(split):
        common_fields = {
            "split": split,
            "amount": 900.0,
            "reported_at": datetime(2025, 1, 1),
        }
        records = [
            common_fields | {"interest_rate": 8.0 + 3 * n, "defaulter": n // 3}
            for n in range(6)
        ]
        make_loan_book(spark, records).coalesce(1).write.parquet(
            f"{tmp_path}/{split}/loan_book.parquet"
        )
        for job in (diagnose_overfitting, explain_score_shift):
            with pytest.raises(MissingInputError, match="tree_nodes"):
                job(spark, f"{tmp_path}/{split}")
        shutil.copyfile(
            f"{small_dir}/tree_nodes.parquet", tmp_path / split / "tree_nodes.parquet"
        )
        return f"{tmp_path}/{split}"

    actual = index_by_key(
        permutation_importance(spark, write_single_split_dataset("test")), "raw_feature"
    )
    assert actual["interest_rate"].importance_rank == 1 and same(
        actual["amount"][1:4], actual["amount"][4:7]
    )

    train_dir = write_single_split_dataset("train")
    assert (
        permutation_importance(spark, train_dir).count()
        == explain_score_shift(spark, train_dir).count()
        == 0
    )
    assert {
        row.is_best for row in diagnose_overfitting(spark, train_dir).collect()
    } == {False}
