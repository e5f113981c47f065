"""Features derived from cleaned records."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.numbers import flag, label_by_upper_bound
from lendgauge.functions.syntax import literal, quoted
from lendgauge.operators.cleaning import MISSING_FLAGS
from lendgauge.operators.frames import (
    with_columns,
    aggregate_by,
    create_small_df,
    explode_variants,
)
from lendgauge.operators.quantiles import melt_non_null_values, quantiles
from lendgauge.schema import LOAN_TO_INCOME, MISSING, SPLIT, TRAIN, UNKNOWN

INCOME = "total_income_pa"


class Feature(NamedTuple):
    """A derived column definition: source columns, SQL expression and, for a band, levels in ascending order."""

    sources: tuple[str, ...]
    sql: str
    levels: tuple[str, ...] = ()


def band(
    column: str, upper_bounds: Mapping[str, float], overflow_label: str
) -> Feature:
    """Define a feature that bins a column into business bands with inclusive upper bounds."""
    return Feature(
        (column,),
        label_by_upper_bound(quoted(column), upper_bounds, overflow_label, MISSING),
        (MISSING, *upper_bounds, overflow_label),
    )


def flag_feature(column: str, condition: str) -> Feature:
    """Define a flag that is 1 where the column satisfies the condition."""
    return Feature((column,), flag(f"{quoted(column)} {condition}"))


def log1p_feature(column: str) -> Feature:
    """Define an ln(1 + x) feature, with negative inputs clipped to 0."""
    return Feature((column,), f"log1p(if({quoted(column)} < 0, 0D, {quoted(column)}))")


_MISSING_FLAG_COLUMNS = ("amount_missing_raw_flag", *MISSING_FLAGS)
_MISSING_COUNT_EXPR = " + ".join(
    [*_MISSING_FLAG_COLUMNS, flag(f"{LOAN_TO_INCOME} IS NULL")]
)

CREDIT_FEATURES = {
    "income_to_loan_buffer": Feature((INCOME, "amount"), f"{INCOME} - amount"),
    "loan_amount_band": band(
        "amount",
        {"<=10K": 10e3, "10K-25K": 25e3, "25K-50K": 50e3, "50K-100K": 100e3},
        ">100K",
    ),
    "income_band": band(
        INCOME,
        {"<=50K": 50e3, "50K-75K": 75e3, "75K-100K": 100e3, "100K-150K": 150e3},
        ">150K",
    ),
    "interest_rate_band": band(
        "interest_rate", {"<=8%": 8, "8%-12%": 12, "12%-16%": 16, "16%-20%": 20}, ">20%"
    ),
    "tenure_band": band("tenure_years", {"<=1Y": 1, "1Y-3Y": 3, "3Y-5Y": 5}, ">5Y"),
    "loan_to_income_band": band(
        LOAN_TO_INCOME,
        {"<=10%": 0.1, "10%-25%": 0.25, "25%-50%": 0.5, "50%-100%": 1},
        ">100%",
    ),
    "high_interest_flag": flag_feature("interest_rate", ">= 16"),
    "long_tenure_flag": flag_feature("tenure_years", "> 5"),
    "high_loan_to_income_flag": flag_feature(LOAN_TO_INCOME, "> 0.5"),
    "loan_to_income_missing_flag": flag_feature(LOAN_TO_INCOME, "IS NULL"),
    "borrower_missingness_flag_count": Feature(
        (*_MISSING_FLAG_COLUMNS, LOAN_TO_INCOME), _MISSING_COUNT_EXPR
    ),
    "has_any_missingness_flag": Feature(
        (*_MISSING_FLAG_COLUMNS, LOAN_TO_INCOME), flag(f"{_MISSING_COUNT_EXPR} > 0")
    ),
}

# Features used by earlier model versions. Some share a name with a current feature but use different bounds.
LEGACY_ROW_FEATURES = {
    "amount_log1p": log1p_feature("amount"),
    "total_income_pa_log1p": log1p_feature(INCOME),
    "loan_to_income_ratio_log1p": log1p_feature(LOAN_TO_INCOME),
    "interest_rate_x_lti": Feature(
        ("interest_rate", LOAN_TO_INCOME), f"interest_rate * {LOAN_TO_INCOME}"
    ),
    "has_prior_delinquency_flag": flag_feature("delinq_2yrs", "> 0"),
    "has_existing_loans_flag": flag_feature("number_of_loans", "> 0"),
    "multiple_loans_flag": flag_feature("number_of_loans", "> 1"),
    "very_high_loan_to_income_flag": flag_feature(LOAN_TO_INCOME, ">= 4"),
}
LEGACY_BANDS = {
    "amount_band": band(
        "amount",
        {"<=25K": 25e3, "25K-50K": 50e3, "50K-100K": 100e3, "100K-250K": 250e3},
        ">250K",
    ),
    "income_band": band(
        INCOME,
        {"<=40K": 40e3, "40K-60K": 60e3, "60K-90K": 90e3, "90K-120K": 120e3},
        ">120K",
    ),
    "loan_to_income_band": band(
        LOAN_TO_INCOME, {"<=0.5": 0.5, "0.5-1.0": 1, "1.0-2.0": 2, "2.0-4.0": 4}, ">4.0"
    ),
    "interest_rate_band": band(
        "interest_rate", {"<=8%": 8, "8%-12%": 12, "12%-16%": 16}, ">16%"
    ),
    "dependents_band": band("dependents", {"0": 0, "1-2": 2}, "3+"),
}
LEGACY_FEATURE_NAMES = (
    *LEGACY_ROW_FEATURES,
    "high_amount_flag",
    "low_income_flag",
    *LEGACY_BANDS,
)

# The documented level order of each ordinal feature.
LEVEL_ORDERS = {
    "tier_of_employment": (UNKNOWN, "A", "B", "C", "D", "E", "F"),
    "work_experience": (UNKNOWN, "<1", "1-2", "2-3", "3-5", "5-10", "10+"),
    **{
        name: feature.levels
        for name, feature in CREDIT_FEATURES.items()
        if feature.levels
    },
}

# Segment columns used for business reporting on model behaviour.
BUSINESS_SEGMENTS = (
    "loan_category",
    "employment_type",
    "home",
    "loan_to_income_band",
    "interest_rate_band",
    "income_band",
    "tenure_band",
)


def add_features(
    cleaned_df: DataFrame, features: Mapping[str, Feature] = CREDIT_FEATURES
) -> DataFrame:
    """Add or recompute derived columns. The default features are computed row by row and never use the label."""
    return with_columns(
        cleaned_df, **{name: feature.sql for name, feature in features.items()}
    )


def build_legacy_features(
    cleaned_df: DataFrame, split_column: str = SPLIT
) -> dict[str, Feature]:
    """Build the feature definitions that older saved models expect. Two flags use training quartiles as thresholds."""
    train_df = melt_non_null_values(
        cleaned_df.filter(f"{quoted(split_column)} = {literal(TRAIN)}"),
        ["amount", INCOME],
    )
    quartiles = {
        row.feature: row.quantiles
        for row in quantiles(train_df, ["feature"], [1, 3], 4).collect()
    }

    def build_quartile_flag(
        column: str, comparison: str, quartile_index: int
    ) -> Feature:
        if column not in quartiles:
            return Feature((column,), "int(NULL)")
        return flag_feature(
            column, f"{comparison} {literal(quartiles[column][quartile_index])}"
        )

    quartile_flags = {
        "high_amount_flag": build_quartile_flag("amount", ">=", 1),
        "low_income_flag": build_quartile_flag(INCOME, "<=", 0),
    }
    return LEGACY_ROW_FEATURES | quartile_flags | LEGACY_BANDS


def build_feature_lineage(
    spark: SparkSession, features: Mapping[str, Feature] = CREDIT_FEATURES
) -> DataFrame:
    """Return the source columns and exact SQL expression of each derived column."""
    records = [
        (name, list(feature.sources), feature.sql) for name, feature in features.items()
    ]
    return create_small_df(
        spark,
        records,
        "feature string, source_columns array<string>, transformation string",
    )


def audit_features(
    df: DataFrame, expected_features: Sequence[str], supplied_features: Sequence[str]
) -> DataFrame:
    """Report each expected feature's non-null count and whether it was supplied or had to be rebuilt."""
    counts_df = aggregate_by(
        df, **{name: f"count({quoted(name)})" for name in expected_features}
    )
    variants = (
        {
            "feature": literal(name),
            "rebuilt": literal(name not in supplied_features),
            "non_null_count": quoted(name),
        }
        for name in expected_features
    )
    return explode_variants(counts_df, variants)
