import json

import numpy as np
import pytest
from lendgauge.operators import policy, scaling
from lendgauge.operators.encoding import LevelCodes, find_undocumented_levels
from lendgauge.operators.frames import create_small_df
from tests.support import column, index_by_key, same


def yeo_johnson(x, power):
    exponent = np.where(x >= 0, power, 2 - power)
    return np.sign(x) * np.expm1(exponent * np.log1p(np.abs(x))) / exponent


def log_likelihood(x, power):
    return -np.log(yeo_johnson(x, power).var()) / 2 + (power - 1) * np.mean(
        np.sign(x) * np.log1p(np.abs(x))
    )


def test_yeo_johnson_powers_maximise_likelihood_and_can_be_reapplied(spark):
    rng = np.random.default_rng(5)
    features = {
        "skewed": rng.lognormal(10, 1, 500),
        "signed": rng.gamma(2, 2, 500) - 3,
        "negative": -rng.lognormal(0, 1, 500),
        "rare": (rng.random(500) < 0.05) * 1.0,
        "constant": np.full(500, 0.1),
    }
    records = zip(range(500), *(values.tolist() for values in features.values()))
    df = create_small_df(
        spark,
        records,
        ", ".join(["row_id int", *(f"{name} double" for name in features)]),
    )
    histogram = scaling.compute_value_histogram(df, list(features))
    clipping = scaling.fit_clipping(histogram, list(features))
    fits = scaling.fit_powers(histogram, clipping)
    restored_rules = scaling.rules_from_table(
        scaling.rules_to_table(spark, scaling.with_powers(clipping, fits))
    )
    transformed_df = scaling.apply_rules(df, restored_rules)

    assert set(fits) == set(features) - {"constant"}
    for name, (power, max_log_likelihood) in fits.items():
        x = np.clip(features[name], *np.percentile(features[name], [1, 99]))
        assert max_log_likelihood == pytest.approx(log_likelihood(x, power), abs=1e-8)
        assert log_likelihood(x, power) > max(
            log_likelihood(x, power + step) for step in (-1e-4, 1e-4)
        )
        assert same(column(transformed_df, name), yeo_johnson(x, power).tolist())


@pytest.mark.parametrize("missing", [0, 3, 400])
def test_clipping_bounds_are_computed_after_imputation(spark, missing):
    observed = [1.0, 2.0, 4.0, 8.0, 16.0, 500.0]
    df = create_small_df(
        spark, [(value,) for value in observed + [None] * missing], "x double"
    )
    rule = scaling.fit_clipping(scaling.compute_value_histogram(df, ["x"]), ["x"])["x"]
    assert same(rule[:3], (6.0, *np.percentile(observed + [6.0] * missing, [1, 99])))


def test_inlined_and_joined_category_encodings_match(spark):
    schema = "row_id int, home string, tier string, defaulter bigint"
    train_df = create_small_df(
        spark,
        [(0, "Rent", "A", 0)] * 3
        + [(0, None, "A", 1)] * 2
        + [(0, "Own", "A", 0), (0, "Boat", "A", 0)],
        schema,
    )
    df = create_small_df(
        spark,
        [
            (1, "Rent", "A", 0),
            (2, None, "G", 0),
            (3, "Own", "A", 0),
            (4, "Tent", None, 0),
        ],
        schema,
    )
    inlined = LevelCodes.fit(train_df, ["home", "tier"], min_rows=2)
    for encoder in (
        inlined,
        LevelCodes(inlined.table, inlined.features, inline_levels=0),
    ):
        encoded = sorted(
            encoder.ordinal(encoder.one_hot(df))
            .select("row_id", "width", "active_slots", "home_code")
            .collect()
        )
        assert encoded == [
            (1, 4, [0, 3], 2),
            (2, 4, [1], 3),
            (3, 4, [2, 3], 1),
            (4, 4, [], -1),
        ]


def test_undocumented_ordinal_levels_are_reported(spark):
    df = create_small_df(
        spark, [("A",), ("G",), ("G",), (None,)], "tier_of_employment string"
    )
    assert find_undocumented_levels(df).collect() == [("tier_of_employment", "G", 2)]


def test_blocked_field_fails_the_policy_check(spark):
    df = spark.range(1).selectExpr(
        "id AS user_id",
        "0 AS defaulter",
        "'train' AS split",
        "1 AS amount",
        "1 AS total_payment",
    )
    checks = index_by_key(policy.run_policy_checks(df), "check_name")
    assert [name for name, check in checks.items() if not check.passed] == [
        "no_blocked_fields"
    ]
