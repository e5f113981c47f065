import numpy as np
import pytest
from lendgauge.operators import metrics
from tests.support import index_by_key, make_scores_df


def test_binned_ranking_metrics_stay_within_tolerance_for_tightly_clustered_scores(
    spark,
):
    rng = np.random.default_rng(7)
    risk = rng.random(3000)
    labels = rng.random(3000) < risk**3
    models = {"spread": risk, "crowded": 0.5 + risk * 1e-9}
    records = [
        (n, name, "test", int(labels[n]), float(scores[n]))
        for name, scores in models.items()
        for n in range(3000)
    ]
    actual = index_by_key(
        metrics.compute_approx_ranking_metrics(
            make_scores_df(spark, records), ["model_name"]
        ),
        "model_name",
    )

    roc_auc = (risk[labels][:, None] > risk[~labels]).mean()
    pr_auc = np.mean([labels[risk >= score].mean() for score in risk[labels]])
    for name in models:
        assert actual[name][1:] == (
            3000,
            labels.sum(),
            pytest.approx(roc_auc, abs=0.002),
            pytest.approx(pr_auc, abs=0.005),
        )
