"""Check the auxiliary policy, review and governance tables that jobs write against hand-computed values."""

import pytest
from lendgauge.models.preprocessing import (
    SKEW_TREATED,
    Preprocessing,
    fit_preprocessing,
)
from lendgauge.operators import features, policy, profiling
from lendgauge.operators.cleaning import QUALITY_COLUMNS, clean
from lendgauge.operators.frames import create_small_df
from lendgauge.reports.features import resample_train
from lendgauge.schema import RECORD_COLUMNS, REPAYMENT_RATIO_COLUMNS, REPAYMENT_COLUMNS
from lendgauge.sources.store import Store
from tests.support import make_loan_book, index_by_key, load_pandas_book

pytestmark = pytest.mark.background

RESTRICTED_COLUMNS = {
    *REPAYMENT_COLUMNS,
    *REPAYMENT_RATIO_COLUMNS,
    "principal_exceeds_amount_flag",
    "industry",
    "role",
}
RESTRICTED_COLUMNS |= {
    "gender",
    "pincode",
    "social_profile",
    "married",
    "delinq_2yrs",
    "number_of_loans",
}


def make_drivers_df(spark):
    records = [
        (1, "interest_rate_band", 0.5, 0.1),
        (2, "amount_missing_flag", 0.2, -0.1),
        (3, "home", 0.1, 0.0),
    ]
    schema = "importance_rank int, raw_feature string, mean_abs_contribution double, mean_contribution double"
    return create_small_df(spark, records, schema)


def make_summary_df(spark):
    rates = (
        "operating_threshold",
        "portfolio_default_rate",
        "test_recall",
        "test_precision",
        "test_review_rate",
    )
    schema = ", ".join(
        [
            "operational_model string",
            *(f"{name} double" for name in (*rates, "test_business_cost")),
        ]
    )
    return create_small_df(spark, [("m", 0.56, 0.08, 0.6, 0.04, 0.93, 1500.0)], schema)


def test_baseline_features_include_loan_terms_and_exclude_blocked_fields(spark):
    policy_df = policy.build_usage_policy(spark, policy.ENGINEERED_COLUMNS)
    baseline = {row.feature for row in policy_df.collect() if row.in_baseline}
    assert len(baseline) == 41 and {"amount", "interest_rate"} <= baseline
    excluded = {
        row.feature for row in policy.get_excluded_features(policy_df).collect()
    }
    assert excluded == RESTRICTED_COLUMNS | {"user_id", "record_sequence", "defaulter"}


def test_derived_columns_inherit_feature_family_and_undeclared_columns_require_review(
    spark,
):
    policy_df = policy.build_usage_policy(
        spark,
        ["interest_rate", "high_interest_flag", "income_band", "home", "shoe_size"],
    )
    assert {
        row[0]: (row.policy, row.feature_count)
        for row in policy.summarise_policy(policy_df).collect()
    } == {
        "price": ("include_in_baseline", 2),
        "debt_burden": ("include_in_baseline", 1),
        "housing": ("include_with_monitoring", 1),
        "undeclared": ("review_before_modelling", 1),
    }


def test_leakage_and_restricted_field_reviews(spark):
    assert {
        row.feature
        for row in policy.review_leakage(spark, RECORD_COLUMNS).collect()
        if row[-1]
    } == set(REPAYMENT_COLUMNS)
    review = policy.review_restricted_fields(
        make_loan_book(spark, []).select("amount", "gender")
    ).collect()
    assert {row.feature: row.present_in_dataset for row in review} == {
        name: name == "gender" for name in RESTRICTED_COLUMNS
    }


def test_lineage_and_flag_dictionary(spark):
    book = make_loan_book(spark, [])
    lineage = dict(
        policy.build_column_lineage(book, clean(book).drop("role"))
        .where("status != 'kept'")
        .collect()
    )
    assert lineage == dict.fromkeys(
        (*QUALITY_COLUMNS, "loan_to_income_ratio"), "added"
    ) | {"role": "removed"}
    buffer_lineage = index_by_key(features.build_feature_lineage(spark), "feature")[
        "income_to_loan_buffer"
    ]
    assert buffer_lineage[1:] == (
        ["total_income_pa", "amount"],
        "total_income_pa - amount",
    )

    flags = {
        name: row[1:4]
        for name, row in index_by_key(
            policy.build_flag_dictionary(spark), "feature"
        ).items()
    }
    assert flags["married_missing_flag"] == (True, ["married"], "record_quality")
    assert flags["principal_exceeds_amount_flag"] == (
        True,
        ["received_principal", "amount"],
        "repayment",
    )
    assert not flags["core_data_quality_issue_count"][0] and len(flags) == 18


def test_profiling_detects_binary_flags_from_values_and_grades_cardinality(spark):
    string_exprs = (
        "'n' || id % 10 AS few",
        "'n' || id % 11 AS some",
        "'n' || id AS many",
    )
    df = spark.range(51).selectExpr(
        "id % 2 AS owns_boat", "id % 3 AS boats", *string_exprs
    )
    profile = profiling.profile_columns(df, df.columns)
    roles = dict(
        profiling.build_data_dictionary(profile)
        .select("column_name", "column_role")
        .collect()
    )
    assert (roles["owns_boat"], roles["boats"]) == (
        "binary_flag_or_quality_signal",
        "numeric_feature",
    )
    assert {
        row.column_name: row[-2:]
        for row in profiling.grade_cardinality(profile).collect()
    } == {
        "few": ("low_cardinality", "low_cardinality_one_hot_candidate"),
        "some": ("medium_cardinality", "medium_cardinality_review_grouping"),
        "many": ("high_cardinality", "high_cardinality_group_or_exclude"),
    }


def test_extreme_power_transform_is_skipped_and_recorded_in_saved_model(
    spark, tmp_path
):
    df = spark.range(400).selectExpr(
        "1e6 - pow(id / 4, 2) AS amount", "'a' AS home", "id % 2 AS defaulter"
    )
    store = Store(spark, tmp_path, "model")
    fit_preprocessing(df, ["amount", "home"], [SKEW_TREATED])[SKEW_TREATED].save(store)
    saved = Preprocessing.load(store)
    assert saved.skipped_powers["amount"] > 10 and saved.numbers["amount"].power is None


def test_resampled_training_rows_have_two_non_defaults_per_default(spark, small_dir):
    n_good, n_bad = (
        load_pandas_book(small_dir)
        .query("split == 'train' and defaulter in (0, 1)")
        .defaulter.value_counts()
    )
    counts = resample_train(spark, small_dir).toPandas().groupby("defaulter").sum()
    assert (counts.under_copies.tolist(), counts.over_copies.tolist()) == (
        [2 * n_bad, n_bad],
        [n_good, n_good // 2],
    )
