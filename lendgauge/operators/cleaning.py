"""Clean loan records without dropping rows, recording each correction in a data quality flag.

All transformations are projections, so they require no shuffle, support streaming DataFrames and let Spark
prune columns that are not used downstream.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lendgauge.functions.numbers import finite_or_null, flag, ratio, divide_if_positive
from lendgauge.functions.syntax import literal, quoted
from lendgauge.functions.text import (
    null_if_missing_token,
    normalise_spelling,
    title_case,
    trim_whitespace,
    normalise_yes_no,
)
from lendgauge.operators.frames import with_columns, require_columns
from lendgauge.schema import (
    FIELD_TYPES,
    LOAN_TO_INCOME,
    NUMERIC_COLUMNS,
    REPAYMENT_RATIO_COLUMNS,
    REPAYMENT_COLUMNS,
    STRING_COLUMNS,
    UNKNOWN,
)

# Alternative column names used by source systems, in order of preference.
COLUMN_ALIASES = {
    "amount": ("loan_amount", "loan_amount_cad"),
    "total_income_pa": ("annual_income", "annual_income_cad", "income"),
    "interest_rate": ("interest_rate_pct",),
    "dependents": ("number_of_dependents",),
    "delinq_2yrs": ("delinq_2_years", "delinquency_2yrs", "delinquencies_2yrs"),
    "number_of_loans": ("num_loans", "existing_loans", "loan_count"),
}

# Known spelling variants mapped to their canonical values.
EMPLOYMENT_TYPE_MAPPING = {
    "Self - Employeed": "Self-Employed",
    "Self-Employeed": "Self-Employed",
    "Self Employed": "Self-Employed",
    "Self-employed": "Self-Employed",
}
HOME_OWNERSHIP_MAPPING = {
    "mortgage": "Mortgage",
    "rent": "Rent",
    "own": "Own",
    "other": "Other/None",
}
VERIFICATION_STATUS_MAPPING = {
    "verified": "Verified",
    "source verified": "Source Verified",
    "not verified": "Not Verified",
}

# String columns that use '0' as a placeholder for a missing value.
PLACEHOLDER_COLUMNS = ("industry", "work_experience")

# String columns whose missing values are imputed as a separate category.
IMPUTED_COLUMNS = (
    "employment_type",
    "tier_of_employment",
    "industry",
    "work_experience",
    "married",
    "social_profile",
    "is_verified",
)

PLACEHOLDER_FLAGS = {
    f"{name}_placeholder_zero_flag": name for name in PLACEHOLDER_COLUMNS
}
MISSING_FLAGS = {
    f"{name}_missing_flag": name
    for name in ("amount", *IMPUTED_COLUMNS, "total_income_pa")
}
AMOUNT_FLAGS = ("amount_missing_raw_flag", "amount_non_positive_flag")
CORE_ISSUE_FLAGS = (*AMOUNT_FLAGS, "principal_exceeds_amount_flag")
BROAD_ISSUE_FLAGS = (*CORE_ISSUE_FLAGS, *PLACEHOLDER_FLAGS)
HAS_CORE_ISSUE = "has_core_data_quality_issue"
HAS_BROAD_ISSUE = "has_broad_data_quality_issue"

QUALITY_COLUMNS = (
    *AMOUNT_FLAGS,
    *PLACEHOLDER_FLAGS,
    *MISSING_FLAGS,
    *REPAYMENT_RATIO_COLUMNS,
    "principal_exceeds_amount_flag",
    "core_data_quality_issue_count",
    HAS_CORE_ISSUE,
    "broad_data_quality_issue_count",
    HAS_BROAD_ISSUE,
)
QUALITY_SIGNALS = tuple(
    name for name in QUALITY_COLUMNS if name not in REPAYMENT_RATIO_COLUMNS
)
QUALITY_FLAGS = tuple(name for name in QUALITY_SIGNALS if not name.endswith("_count"))

# The source columns each data quality signal is derived from.
SIGNAL_SOURCE_COLUMNS = {
    **dict.fromkeys(AMOUNT_FLAGS, ("amount",)),
    **{name: (column,) for name, column in (PLACEHOLDER_FLAGS | MISSING_FLAGS).items()},
    "principal_exceeds_amount_flag": ("received_principal", "amount"),
    **dict.fromkeys(
        ("core_data_quality_issue_count", HAS_CORE_ISSUE), CORE_ISSUE_FLAGS
    ),
    **dict.fromkeys(
        ("broad_data_quality_issue_count", HAS_BROAD_ISSUE), BROAD_ISSUE_FLAGS
    ),
}


def standardise_column_names(df: DataFrame) -> DataFrame:
    """Rename the first available alias of each missing column to its canonical name."""
    existing_columns = set(df.columns)
    sources = {
        name: [source for source in (name, *aliases) if source in existing_columns]
        for name, aliases in COLUMN_ALIASES.items()
    }
    renames = {
        matches[0]: name
        for name, matches in sources.items()
        if matches and matches[0] != name
    }
    return df.withColumnsRenamed(renames) if renames else df


def coerce_numeric_columns(
    df: DataFrame, columns: Iterable[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Coerce values to finite numbers or null. Strings are cast to double; integer columns are unchanged."""
    dtypes = dict(df.dtypes)
    columns_to_cast = [
        name for name in columns if dtypes[name] in ("string", "float", "double")
    ]
    return with_columns(
        df,
        **{
            name: finite_or_null(f"try_cast({quoted(name)} AS double)")
            for name in columns_to_cast
        },
    )


def normalise_text(df: DataFrame, columns: Iterable[str] = STRING_COLUMNS) -> DataFrame:
    """Trim whitespace and replace missing-value tokens with null."""
    quoted_names = {name: quoted(name) for name in columns}
    df = with_columns(
        df, **{name: trim_whitespace(column) for name, column in quoted_names.items()}
    )
    return with_columns(
        df,
        **{
            name: null_if_missing_token(column) for name, column in quoted_names.items()
        },
    )


def with_loan_to_income(df: DataFrame) -> DataFrame:
    """Add or recompute the ratio of loan amount to annual income."""
    return with_columns(
        df, **{LOAN_TO_INCOME: divide_if_positive("amount", "total_income_pa")}
    )


def _clean_invalid_values(df: DataFrame) -> DataFrame:
    """Flag invalid values, replace them with null and normalise category spellings."""
    return with_columns(
        df,
        amount_missing_raw_flag="int(amount IS NULL)",
        amount_non_positive_flag=flag("amount <= 0"),
        **{name: flag(f"{column} = '0'") for name, column in PLACEHOLDER_FLAGS.items()},
        **{column: f"nullif({column}, '0')" for column in PLACEHOLDER_COLUMNS},
        amount="if(amount > 0, amount, NULL)",
        employment_type=normalise_spelling("employment_type", EMPLOYMENT_TYPE_MAPPING),
        home=normalise_spelling("lower(home)", HOME_OWNERSHIP_MAPPING),
        is_verified=normalise_spelling("is_verified", VERIFICATION_STATUS_MAPPING),
        gender=title_case("gender"),
        married=normalise_yes_no("married"),
        social_profile=normalise_yes_no("social_profile"),
    )


def _add_missing_flags_and_ratios(df: DataFrame) -> DataFrame:
    """Flag missing values before imputing them, and add repayment-to-amount ratios."""
    return with_columns(
        df,
        **{name: f"int({column} IS NULL)" for name, column in MISSING_FLAGS.items()},
        **{
            column: f"coalesce({column}, {literal(UNKNOWN)})"
            for column in IMPUTED_COLUMNS
        },
        **{
            name: ratio(column, "amount")
            for name, column in zip(
                REPAYMENT_RATIO_COLUMNS, REPAYMENT_COLUMNS, strict=True
            )
        },
        principal_exceeds_amount_flag=flag("received_principal > amount"),
    )


def _add_issue_counts(df: DataFrame) -> DataFrame:
    core_count_expr = " + ".join(CORE_ISSUE_FLAGS)
    broad_count_expr = " + ".join(BROAD_ISSUE_FLAGS)
    return with_columns(
        df,
        core_data_quality_issue_count=core_count_expr,
        has_core_data_quality_issue=flag(f"{core_count_expr} > 0"),
        broad_data_quality_issue_count=broad_count_expr,
        has_broad_data_quality_issue=flag(f"{broad_count_expr} > 0"),
    )


def clean(loan_book: DataFrame) -> DataFrame:
    """Standardise numeric and string columns, and add `loan_to_income_ratio` and the `QUALITY_COLUMNS`."""
    loan_book = require_columns(
        standardise_column_names(loan_book), FIELD_TYPES, "The loan book"
    )
    normalised = normalise_text(coerce_numeric_columns(loan_book))
    return _add_issue_counts(
        _add_missing_flags_and_ratios(
            with_loan_to_income(_clean_invalid_values(normalised))
        )
    )
