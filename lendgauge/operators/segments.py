"""Risk and exposure by segment. The loan book is aggregated once, regardless of the number of segment columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.numbers import percent, ratio, total
from lendgauge.functions.syntax import literal, quoted, struct_of
from lendgauge.functions.text import segment_label
from lendgauge.operators.cleaning import (
    HAS_BROAD_ISSUE,
    HAS_CORE_ISSUE,
    QUALITY_SIGNALS,
)
from lendgauge.operators.frames import (
    with_columns,
    melt,
    melt_segments,
    select_columns,
    combine_by_key,
    aggregate_by,
)
from lendgauge.operators.ordering import SLICE, with_row_numbers, slice_by_range
from lendgauge.operators.quantiles import compute_median_columns, melt_non_null_values
from lendgauge.operators.sketches import (
    MergeableAggregate,
    distinct_count_sketch,
    percentile_sketch,
    aggregate_with_salting,
)
from lendgauge.schema import BORROWER_ID, EXPOSURE, LOAN_TO_INCOME, TARGET
from lendgauge.session import checkpoint

SEGMENT_KEYS = ("segment_column", "segment_value")
MIN_SEGMENT_ROWS = 100

RISK_SEGMENTS = (
    "loan_category",
    "employment_type",
    "tier_of_employment",
    "work_experience",
    "home",
    "married",
    "is_verified",
    "amount_missing_flag",
    HAS_CORE_ISSUE,
    HAS_BROAD_ISSUE,
)
SEGMENT_PAIRS = (
    ("loan_category", "employment_type"),
    ("loan_category", "home"),
    ("employment_type", "tier_of_employment"),
    ("loan_category", "amount_missing_flag"),
    ("home", HAS_CORE_ISSUE),
)
CONCENTRATION_SEGMENTS = (
    "loan_category",
    "employment_type",
    "tier_of_employment",
    "home",
    "is_verified",
)
PROXY_SEGMENTS = (
    "gender",
    "married",
    "dependents",
    "home",
    "pincode",
    "social_profile",
    "is_verified",
)
HIGH_CARDINALITY_SEGMENTS = ("industry", "role", "pincode")
MEDIAN_COLUMNS = {
    "median_amount": "amount",
    "median_income": "total_income_pa",
    "median_interest_rate": "interest_rate",
    "median_loan_to_income_ratio": LOAN_TO_INCOME,
}

# Aggregates over a `label` column.
OUTCOME_AGGREGATES = {
    "row_count": "count(*)",
    "default_count": "count_if(label = 1)",
    "default_rate_pct": percent("count_if(label = 1)", "count_if(label IN (0, 1))"),
}


def compute_segment_totals(
    df: DataFrame,
    segments: Sequence[str],
    target: str = TARGET,
    exposure: str | None = EXPOSURE,
) -> DataFrame:
    """Aggregate row counts, outcomes and exposure per segment, with no minimum segment size."""
    return aggregate_by(
        melt_segments(
            df,
            segments,
            label=quoted(target),
            owed=quoted(exposure) if exposure else "double(NULL)",
        ),
        SEGMENT_KEYS,
        **OUTCOME_AGGREGATES,
        labelled_count="count_if(label IN (0, 1))",
        exposure=total("owed"),
        average_exposure="avg(owed)",
    )


def compute_segment_shares(
    df: DataFrame,
    segments: Sequence[str],
    target: str = TARGET,
    exposure: str | None = EXPOSURE,
) -> DataFrame:
    """Extend `compute_segment_totals` with portfolio shares, default rate lift and exposure at risk."""
    totals = checkpoint(compute_segment_totals(df, segments, target, exposure))
    # Safe to broadcast: there is only one row per segment column.
    book_totals = aggregate_by(
        totals,
        ["segment_column"],
        book_rows="sum(row_count)",
        book_exposure="sum(exposure)",
        book_rate_pct=percent("sum(default_count)", "sum(labelled_count)"),
    )
    return with_columns(
        totals.join(F.broadcast(book_totals), "segment_column"),
        portfolio_share_pct=percent("row_count", "book_rows"),
        exposure_share_pct=percent("exposure", "book_exposure"),
        default_rate_lift=ratio("default_rate_pct", "book_rate_pct"),
        exposure_at_risk="exposure * default_rate_pct / 100",
    ).drop("book_rows", "book_exposure")


def _rank_segments(
    df: DataFrame, metric_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank segments by the given metrics in descending order, breaking ties by segment key."""
    negated = {f"_falling_{name}": f"-{name}" for name in metric_cols}
    sort_cols = [*negated, *SEGMENT_KEYS]
    return with_row_numbers(
        slice_by_range(with_columns(df, **negated), sort_cols), [], sort_cols, rank_col
    ).drop(*negated)


def compute_segment_medians(
    df: DataFrame,
    segments: Sequence[str],
    median_cols: Mapping[str, str] = MEDIAN_COLUMNS,
) -> DataFrame:
    """Compute exact medians per segment. `median_cols` maps each output column to its source column."""
    long_df = melt_non_null_values(df, list(median_cols.values()), *segments)
    return compute_median_columns(
        long_df,
        SEGMENT_KEYS,
        median_cols,
        regroup=lambda sliced: melt_segments(
            sliced, segments, "feature", "value", SLICE
        ),
    )


def segment_risk(
    shares: DataFrame, medians: DataFrame, min_rows: int = MIN_SEGMENT_ROWS
) -> DataFrame:
    """Combine `compute_segment_shares` and `compute_segment_medians` output for segments with at least `min_rows` rows."""
    metrics = select_columns(
        shares,
        *SEGMENT_KEYS,
        *OUTCOME_AGGREGATES,
        "portfolio_share_pct",
        "exposure",
        "exposure_share_pct",
    )
    return combine_by_key(SEGMENT_KEYS, metrics, medians).filter(
        f"row_count >= {min_rows}"
    )


def find_high_risk_segments(
    shares: DataFrame, min_rows: int = 250, min_lift: float = 1.25
) -> DataFrame:
    """Rank the segments from `compute_segment_shares` that meet the minimum row count and default rate lift."""
    high_risk_df = shares.filter(
        f"row_count >= {min_rows} AND default_rate_lift >= {literal(min_lift)}"
    )
    metric_cols = (
        "row_count",
        "default_rate_pct",
        "default_rate_lift",
        "exposure",
        "exposure_at_risk",
    )
    return select_columns(
        _rank_segments(high_risk_df, ["default_rate_lift", "row_count"], "place"),
        *SEGMENT_KEYS,
        *metric_cols,
        risk_rank="int(place)",
    )


def rank_by_exposure(shares: DataFrame, min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    """Rank all segments from `compute_segment_shares` by exposure and flag those with a small sample size."""
    return select_columns(
        _rank_segments(
            with_columns(shares, cents="round(exposure, 2)"), ["cents"], "exposure_rank"
        ),
        *SEGMENT_KEYS,
        *OUTCOME_AGGREGATES,
        *(
            "default_rate_lift",
            "exposure",
            "average_exposure",
            "exposure_share_pct",
            "exposure_at_risk",
            "exposure_rank",
        ),
        low_sample=f"row_count < {min_rows}",
    )


def summarise_groups(shares: DataFrame, min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    """Summarise each group from `compute_segment_shares`. The default rate denominator includes unlabelled rows."""
    return select_columns(
        shares,
        *SEGMENT_KEYS,
        "row_count",
        row_share_pct="portfolio_share_pct",
        default_count="default_count",
        default_rate_pct=percent("default_count", "row_count"),
        total_exposure="exposure",
        exposure_share_pct="exposure_share_pct",
        average_exposure="average_exposure",
        meets_min_rows=f"row_count >= {min_rows}",
    )


def compute_two_way_risk(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]] = SEGMENT_PAIRS,
    min_rows: int = MIN_SEGMENT_ROWS,
    target: str = TARGET,
    exposure: str = EXPOSURE,
) -> DataFrame:
    """Compute the default rate and exposure of each two-way segment with at least `min_rows` rows."""
    long_df = melt_level_pairs(df, pairs, label=quoted(target), owed=quoted(exposure))
    keys = ["feature_1", "feature_2", "feature_1_value", "feature_2_value"]
    return aggregate_by(
        long_df, keys, **OUTCOME_AGGREGATES, total_exposure=total("owed")
    ).filter(f"row_count >= {min_rows}")


def melt_level_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], /, **columns: str
) -> DataFrame:
    """Unpivot to one row per input row and column pair, with both column names and their levels."""
    pair_structs = {
        f"pair_{index}": struct_of(
            {
                "feature_1": literal(first),
                "feature_2": literal(second),
                "feature_1_value": segment_label(quoted(first)),
                "feature_2_value": segment_label(quoted(second)),
            }
        )
        for index, (first, second) in enumerate(pairs)
    }
    return melt(df, pair_structs, ("pair", "levels"), **columns).select(
        "levels.*", *columns
    )


def compute_flag_risk(
    df: DataFrame, flags: Sequence[str] = QUALITY_SIGNALS, target: str = TARGET
) -> DataFrame:
    """Compute the frequency and default rate of each value of each flag."""
    # There are few distinct flag combinations, so pre-aggregate before unpivoting.
    counts_df = aggregate_by(
        with_columns(df, _label=quoted(target)), [*flags, "_label"], _rows="count(*)"
    )
    long_df = melt(
        counts_df,
        {name: f"int({quoted(name)})" for name in flags},
        ("flag", "flag_value"),
        "_label",
        "_rows",
    )
    default_count = total("if(_label = 1, _rows, 0)")
    return aggregate_by(
        long_df,
        ["flag", "flag_value"],
        row_count="sum(_rows)",
        row_pct=percent("sum(_rows)", "sum(sum(_rows)) OVER (PARTITION BY flag)"),
        default_count=default_count,
        default_rate_pct=percent(default_count, "sum(if(_label IN (0, 1), _rows, 0))"),
    )


def compute_segment_concentration(totals: DataFrame) -> DataFrame:
    """Compute each column's row and exposure Herfindahl indexes and top exposure segment from `compute_segment_totals`."""
    return aggregate_by(
        totals,
        ["segment_column"],
        unique_segments="count(*)",
        hhi_rows=ratio("sum(pow(row_count, 2))", "pow(sum(row_count), 2)"),
        hhi_exposure=ratio("sum(pow(exposure, 2))", "pow(sum(exposure), 2)"),
        top_exposure_segment="min_by(segment_value, struct(-exposure, segment_value)) FILTER (WHERE exposure > 0)",
        top_exposure_share_pct=percent("max(exposure)", "sum(exposure)"),
    )


def approx_profile_segments(
    df: DataFrame,
    segments: Sequence[str] = HIGH_CARDINALITY_SEGMENTS,
    target: str = TARGET,
    exposure: str = EXPOSURE,
    income: str = "total_income_pa",
    borrower: str = BORROWER_ID,
) -> DataFrame:
    """Profile high-cardinality segment columns in one pass, with exact totals and approximate medians and borrower counts."""
    columns = {
        "label": target,
        "owed": exposure,
        "income": income,
        "borrower": borrower,
    }
    median_cols = {"approx_median_amount": "owed", "approx_median_income": "income"}
    aggregates = {
        "row_count": MergeableAggregate("count(*)"),
        "default_count": MergeableAggregate("count_if(label = 1)"),
        "exposure": MergeableAggregate(total("owed")),
        "approx_borrowers": distinct_count_sketch("borrower", 13),
        **{
            name: percentile_sketch(f"double({column})", [0.5], 1024)
            for name, column in median_cols.items()
        },
    }
    long_df = melt_segments(
        df, segments, **{name: quoted(column) for name, column in columns.items()}
    )
    return with_columns(
        aggregate_with_salting(long_df, SEGMENT_KEYS, aggregates),
        **{name: f"{name}[0]" for name in median_cols},
    )
