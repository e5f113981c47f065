"""Test scoring and Shapley values for tree ensembles built from node tables against reference implementations."""

import math
import weakref
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from lendgauge.errors import IntegrityError, MissingInputError
from lendgauge.models.saved import build_model_from_nodes
from lendgauge.models.trees import BoostedTrees
from lendgauge.operators.cleaning import clean
from lendgauge.operators.features import audit_features
from lendgauge.operators.frames import create_small_df
from lendgauge.sources.tables import load_engineered_book
from tests.support import make_loan_book, column

FEATURE_NAMES = ["a", "b", "c", "d"]
NODE_SCHEMA = (
    "tree_id bigint, node_number int, is_leaf boolean, feature string, threshold double, missing_left boolean, "
    "cover bigint, leaf_value double"
)


def generate_trees(rng, max_depth):
    """Generate unbalanced trees that can split on the same feature several times along a path."""
    nodes = []

    def build_subtree(tree_id, node_id):
        is_leaf = node_id >= 2 ** max_depth or (
            rng.random() < 0.2 and (tree_id, node_id) != (0, 1)
        )
        cover = (
            rng.integers(1, 50)
            if is_leaf
            else build_subtree(tree_id, 2 * node_id)
            + build_subtree(tree_id, 2 * node_id + 1)
        )
        split = (
            ("", 0.0)
            if is_leaf
            else (rng.choice(FEATURE_NAMES), float(rng.integers(1, 4)))
        )
        nodes.append(
            (
                tree_id,
                node_id,
                is_leaf,
                *split,
                rng.random() < 0.5,
                cover,
                rng.normal() * is_leaf,
            )
        )
        return cover

    for tree_id in range(3):
        build_subtree(tree_id, 1)
    return pd.DataFrame(
        nodes, columns=[field.split()[0] for field in NODE_SCHEMA.split(", ")]
    )


def coalition_value(nodes, record, coalition):
    def evaluate(tree_id, node_id):
        node = nodes[tree_id, node_id]
        if node.is_leaf:
            return node.leaf_value
        if node.feature in coalition:
            x = record[node.feature]
            return evaluate(
                tree_id,
                2 * node_id
                + (not (node.missing_left if math.isnan(x) else x < node.threshold)),
            )
        return (
            sum(
                nodes[tree_id, child].cover * evaluate(tree_id, child)
                for child in (2 * node_id, 2 * node_id + 1)
            )
            / node.cover
        )

    return sum(evaluate(tree_id, 1) for tree_id in range(3))


@pytest.mark.parametrize("depth", [1, 2, 3, 4, 7])
def test_shapley_values_match_average_over_all_permutations(depth):
    rng = np.random.default_rng(depth)
    nodes_pdf = generate_trees(rng, depth)
    nodes = {(node.tree_id, node.node_number): node for node in nodes_pdf.itertuples()}
    ensemble = BoostedTrees(nodes_pdf, FEATURE_NAMES).ensemble
    inputs = rng.choice([0, 1, 2, 3, np.nan], (len(FEATURE_NAMES), 12))
    orderings = list(permutations(FEATURE_NAMES))

    for values, margin, contributions in zip(
        inputs.T, ensemble.predict(inputs), ensemble.shapley_values(inputs).T
    ):
        record = dict(zip(FEATURE_NAMES, values))
        for name, contribution in zip(FEATURE_NAMES, contributions):
            coalitions = [ordering[: ordering.index(name)] for ordering in orderings]
            gains = [
                coalition_value(nodes, record, {*coalition, name})
                - coalition_value(nodes, record, coalition)
                for coalition in coalitions
            ]
            assert contribution == pytest.approx(np.mean(gains), abs=1e-12)
        assert margin == pytest.approx(coalition_value(nodes, record, FEATURE_NAMES))
        assert ensemble.expected_value == pytest.approx(
            coalition_value(nodes, record, ())
        )


def make_stumps_df(spark, *splits):
    nodes = []
    for tree_id, (feature, threshold, leaf_value) in enumerate(splits):
        nodes.append((tree_id, 1, False, feature, threshold, True, 2, 0.0))
        nodes += [
            (tree_id, 2, True, "", 0.0, False, 1, 0.0),
            (tree_id, 3, True, "", 0.0, False, 1, leaf_value),
        ]
    return create_small_df(spark, nodes, NODE_SCHEMA)


def test_resolves_inputs_by_name_and_rebuilds_legacy_features(spark):
    loans_df = clean(
        make_loan_book(
            spark, [{"amount": 100.0, "loan_category": "Boat_2"}, {"amount": 5.0}, {}]
        )
    )
    nodes_df = make_stumps_df(
        spark,
        ("numeric__amount", 5.0, 1.0),
        ("categorical__loan_category_Boat_2", 0.5, 2.0),
        ("numeric__amount_log1p", 4.0, 4.0),
    )
    assert column(
        build_model_from_nodes(nodes_df, loans_df).score(loans_df), "margin"
    ) == [7.0, 1.0, 0.0]


def test_resolves_band_version_from_category_levels(spark, data_dir):
    loans_df = load_engineered_book(spark, data_dir)
    legacy_split, current_split = (
        ("categorical__income_band_" + level, 0.5, 1.0)
        for level in ("40K-60K", "50K-75K")
    )
    model = build_model_from_nodes(make_stumps_df(spark, legacy_split), loans_df)
    assert model.score(loans_df).where("margin = 1").count() == 2938
    assert (
        audit_features(
            model.score(loans_df), ["income_band"], model.supplied_by(loans_df)
        )
        .first()
        .rebuilt
    )
    assert "income_band" in build_model_from_nodes(
        make_stumps_df(spark, current_split), loans_df
    ).supplied_by(loans_df)
    with pytest.raises(MissingInputError, match="no version of income_band"):
        build_model_from_nodes(
            make_stumps_df(spark, legacy_split, current_split), loans_df
        )


def test_rejects_invalid_models(spark):
    loans_df = clean(make_loan_book(spark, [{}]))
    with pytest.raises(MissingInputError, match="shoe_size"):
        build_model_from_nodes(
            make_stumps_df(spark, ("numeric__shoe_size", 1.0, 1.0)), loans_df
        )
    with pytest.raises(MissingInputError, match="empty"):
        build_model_from_nodes(make_stumps_df(spark), loans_df)
    with pytest.raises(IntegrityError, match="child"):
        build_model_from_nodes(
            make_stumps_df(spark, ("numeric__amount", 1.0, 1.0)).where(
                "node_number < 3"
            ),
            loans_df,
        )


def count_retained_batches(method_name):
    """Call the ensemble method on ten batches and count those still in memory right after it returns."""
    evaluate = getattr(
        BoostedTrees(
            generate_trees(np.random.default_rng(0), 3), FEATURE_NAMES
        ).ensemble,
        method_name,
    )
    retained_count = 0
    for _ in range(10):
        inputs = np.ones((len(FEATURE_NAMES), 5))
        batch_ref = weakref.ref(inputs)
        evaluate(inputs)
        del inputs
        retained_count += batch_ref() is not None
    return retained_count


def test_shapley_values_does_not_retain_input_batch():
    assert count_retained_batches("shapley_values") == 0


def test_predict_does_not_retain_input_batch():
    assert count_retained_batches("predict") == 0


def test_deep_tree_quadrature_points_are_bounded_by_feature_count(monkeypatch):
    point_counts = []
    original_leggauss = np.polynomial.legendre.leggauss
    monkeypatch.setattr(
        np.polynomial.legendre,
        "leggauss",
        lambda n: point_counts.append(n) or original_leggauss(n),
    )
    rng = np.random.default_rng(7)
    nodes_pdf = generate_trees(rng, 9)
    # In an imported model, a node's cover may differ from the sum of its children's covers.
    ensemble = BoostedTrees(
        nodes_pdf.assign(cover=nodes_pdf.cover + 1), FEATURE_NAMES
    ).ensemble
    inputs = rng.choice([0, 1, 2, 3, np.nan], (len(FEATURE_NAMES), 50))
    assert ensemble.shapley_values(inputs).sum(
        0
    ) + ensemble.expected_value == pytest.approx(ensemble.predict(inputs))
    assert ensemble.depth == 9 and max(point_counts) == len(FEATURE_NAMES) / 2
