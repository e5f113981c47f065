"""Column families and the usage policies that control which columns a model may use.

Each column is declared in exactly one family, and derived features inherit the family of their source column.
Policies, roles, reviews and model driver notes are all derived from these declarations.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.syntax import literal, is_in
from lendgauge.operators.checks import known_checks
from lendgauge.operators.cleaning import (
    QUALITY_COLUMNS,
    QUALITY_FLAGS,
    QUALITY_SIGNALS,
    SIGNAL_SOURCE_COLUMNS,
)
from lendgauge.operators.features import CREDIT_FEATURES
from lendgauge.operators.frames import (
    with_columns,
    get_numeric_columns,
    aggregate_by,
    create_small_df,
    get_string_columns,
)
from lendgauge.schema import (
    METADATA_COLUMNS,
    CLEANED_COLUMNS,
    LOAN_TO_INCOME,
    RECORD_KEY,
    REPAYMENT_RATIO_COLUMNS,
    REPAYMENT_COLUMNS,
    SPLIT,
    TARGET,
)

INCLUDED = "include_in_baseline"
MONITORED = "include_with_monitoring"
ON_HOLD = "review_before_modelling"
EXCLUDED = "exclude_from_baseline"
INCLUDING_POLICIES = (INCLUDED, MONITORED)

FLAG_ROLE = "binary_flag_or_quality_signal"
_PROXY_ROLE = "sensitive_or_proxy_review"


class ColumnFamily(NamedTuple):
    """Columns that share a usage policy. If `role` is unset, it is inferred from each column's data type."""

    name: str
    columns: tuple[str, ...]
    policy: str
    note: str
    role: str | None = None


REPAYMENT_FAMILY = ColumnFamily(
    "repayment",
    (*REPAYMENT_COLUMNS, *REPAYMENT_RATIO_COLUMNS, "principal_exceeds_amount_flag"),
    EXCLUDED,
    "Repayments are known only after lending and give the outcome away.",
    "repayment_or_leakage_monitoring_only",
)
COLUMN_FAMILIES = (
    ColumnFamily(
        "outcome",
        (TARGET,),
        "exclude_from_features",
        "It is what the model predicts.",
        "target",
    ),
    ColumnFamily(
        "bookkeeping",
        (*RECORD_KEY, *METADATA_COLUMNS),
        "exclude_from_model",
        "It locates a record and says nothing about its risk.",
        "identifier",
    ),
    REPAYMENT_FAMILY,
    ColumnFamily(
        "protected_trait",
        ("gender", "pincode", "social_profile", "married"),
        EXCLUDED,
        "It is, or stands in for, a protected trait; keep it for fairness reviews.",
        _PROXY_ROLE,
    ),
    ColumnFamily(
        "masked_code",
        ("industry", "role"),
        EXCLUDED,
        "Its many masked levels cannot be explained to a borrower.",
    ),
    ColumnFamily(
        "credit_history",
        ("delinq_2yrs", "number_of_loans"),
        ON_HOLD,
        "It may have been recorded after the lending decision.",
    ),
    ColumnFamily(
        "housing",
        ("home",),
        MONITORED,
        "Housing mirrors wealth, so its effect is watched.",
        _PROXY_ROLE,
    ),
    ColumnFamily(
        "circumstances",
        ("dependents", "is_verified"),
        MONITORED,
        "It may mirror social standing, so its effect is watched.",
    ),
    ColumnFamily(
        "price",
        ("interest_rate",),
        INCLUDED,
        "The rate echoes earlier underwriting and moves with the tariff.",
    ),
    ColumnFamily(
        "product",
        ("loan_category", "tenure_years"),
        INCLUDED,
        "Its effect shifts when the product range does.",
    ),
    ColumnFamily(
        "debt_burden",
        ("amount", "total_income_pa", LOAN_TO_INCOME),
        INCLUDED,
        "It weighs the loan against the means to repay it, and can be given to a borrower as a reason.",
    ),
    ColumnFamily(
        "job",
        ("employment_type", "tier_of_employment", "work_experience"),
        INCLUDED,
        "It is self-reported and often missing, so part of its effect may be that of the gap.",
    ),
    ColumnFamily(
        "record_quality",
        tuple(
            name
            for name in (*QUALITY_SIGNALS, "loan_to_income_missing_flag")
            if name not in REPAYMENT_FAMILY.columns
        ),
        INCLUDED,
        "It describes the record and not the borrower, so a change in a source system changes scores.",
        FLAG_ROLE,
    ),
)
UNDECLARED_FAMILY = ColumnFamily(
    "undeclared", (), ON_HOLD, "Nobody has declared what it holds or when it is known."
)

_FAMILY_BY_COLUMN = {
    name: family for family in COLUMN_FAMILIES for name in family.columns
}


def family_of(name: str) -> ColumnFamily:
    """Return a column's declared family, falling back to that of its first source column, then `UNDECLARED_FAMILY`."""
    if name not in _FAMILY_BY_COLUMN and name in CREDIT_FEATURES:
        return family_of(CREDIT_FEATURES[name].sources[0])
    return _FAMILY_BY_COLUMN.get(name, UNDECLARED_FAMILY)


def get_allowed_features(
    columns: Iterable[str], policies: Sequence[str] = INCLUDING_POLICIES
) -> list[str]:
    """Return the columns whose policy is in `policies` (by default, those a model may use), preserving order."""
    return [name for name in columns if family_of(name).policy in policies]


ENGINEERED_COLUMNS = (*CLEANED_COLUMNS, *QUALITY_COLUMNS, *CREDIT_FEATURES)
MODEL_FEATURES = tuple(get_allowed_features(ENGINEERED_COLUMNS))


def family_note_expr(name_expr: str) -> str:
    """Build a SQL CASE expression that maps the column name given by `name_expr` to its family's note."""
    columns_by_family = {
        family: [name for name in ENGINEERED_COLUMNS if family_of(name) is family]
        for family in COLUMN_FAMILIES
    }
    cases = (
        f"WHEN {is_in(name_expr, names)} THEN {literal(family.note)}"
        for family, names in columns_by_family.items()
    )
    return f"CASE {' '.join(cases)} ELSE {literal(UNDECLARED_FAMILY.note)} END"


def build_usage_policy(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return each column's family, policy and policy reason, and whether it is a baseline feature."""
    records = [
        (
            name,
            family.name,
            family.policy,
            family.note,
            family.policy in INCLUDING_POLICIES,
        )
        for name, family in zip(columns, map(family_of, columns), strict=True)
    ]
    schema = "feature string, feature_family string, policy string, reason string, in_baseline boolean"
    return create_small_df(spark, records, schema)


def summarise_policy(policy: DataFrame) -> DataFrame:
    """Count the features in each family of a usage policy."""
    return aggregate_by(
        policy, ["feature_family", "policy", "reason"], feature_count="count(*)"
    )


def get_excluded_features(policy: DataFrame) -> DataFrame:
    """Filter a usage policy to the features that are excluded or pending review."""
    return policy.filter("NOT in_baseline")


def run_policy_checks(modelling_table: DataFrame) -> DataFrame:
    """Check that a modelling table has target and split columns and no features blocked by the policy."""
    columns = modelling_table.columns
    features = [
        name for name in columns if name not in (TARGET, *RECORD_KEY, *METADATA_COLUMNS)
    ]
    return known_checks(
        modelling_table.sparkSession,
        target_present=int(TARGET not in columns),
        split_present=int(SPLIT not in columns),
        no_blocked_fields=len(features) - len(get_allowed_features(features)),
    )


def review_restricted_fields(rows: DataFrame) -> DataFrame:
    """List every declared field that is excluded or on hold, and whether it is present in `rows`."""
    restricted_fields = get_allowed_features(_FAMILY_BY_COLUMN, (EXCLUDED, ON_HOLD))
    return with_columns(
        build_usage_policy(rows.sparkSession, restricted_fields),
        present_in_dataset=is_in("feature", rows.columns),
    )


def review_leakage(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return the usage policy for raw columns, flagging those that would cause target leakage."""
    return with_columns(
        build_usage_policy(spark, columns),
        leaks_outcome=f"feature_family = {literal(REPAYMENT_FAMILY.name)}",
    )


def get_column_roles(
    rows: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Return the data type and governance role of each column."""
    dtypes = dict(rows.dtypes)
    default_roles = dict.fromkeys(get_numeric_columns(rows), "numeric_feature")
    default_roles |= dict.fromkeys(get_string_columns(rows), "categorical_feature")

    def get_role(name: str) -> str:
        return (
            "target"
            if name == target
            else family_of(name).role or default_roles.get(name, "unknown_or_mixed")
        )

    records = [(name, dtypes[name], get_role(name)) for name in columns]
    return create_small_df(
        rows.sparkSession,
        records,
        "column_name string, data_type string, column_role string",
    )


def build_flag_dictionary(spark: SparkSession) -> DataFrame:
    """List the data quality signals added by cleaning, with their type (flag or count), source columns and policy."""
    records = [
        (name, name in QUALITY_FLAGS, list(SIGNAL_SOURCE_COLUMNS[name]))
        for name in QUALITY_SIGNALS
    ]
    signals = create_small_df(
        spark, records, "feature string, is_flag boolean, source_columns array<string>"
    )
    return signals.join(build_usage_policy(spark, QUALITY_SIGNALS), "feature")


def build_column_lineage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report which columns a transformation kept, added and removed."""
    old_columns = before.columns
    new_columns = after.columns
    records = [
        (name, "kept" if name in old_columns else "added") for name in new_columns
    ]
    records += [(name, "removed") for name in old_columns if name not in new_columns]
    return create_small_df(
        before.sparkSession, records, "column_name string, status string"
    )
