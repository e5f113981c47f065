"""Measure feature drift against a baseline population using the population stability index (PSI).

`baseline` is the predicate that selects the baseline rows, and `side` is the expression that gives a row's
comparison group (null for none). A row may belong to both. Buckets are derived from the baseline only,
and all features and comparison groups are aggregated together.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from lendgauge.functions.distributions import kolmogorov_p_value
from lendgauge.functions.numbers import bucketize, label_by_upper_bound, percent, ratio
from lendgauge.functions.syntax import case_when, literal, is_in, over, quoted
from lendgauge.functions.text import segment_label
from lendgauge.operators.frames import (
    with_columns,
    melt,
    melt_numeric,
    select_columns,
    combine_by_key,
    stack,
    aggregate_by,
    create_small_df,
    explode_variants,
)
from lendgauge.operators.histograms import Histograms
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.ordering import top_k
from lendgauge.operators.quantiles import (
    DECILES,
    melt_non_null_values,
    compute_quantile_cuts,
)
from lendgauge.schema import HELD_OUT_SPLITS, MEASURE_COLUMNS, SPLIT, TRAIN
from lendgauge.session import map_concurrently, checkpoint

PSI_WARNING_THRESHOLD = 0.10
PSI_BREACH_THRESHOLD = 0.25
MIN_BUCKET_SHARE = 1e-6
MAX_UNBINNED_LEVELS = 50
MISSINGNESS_GAP_POINTS = 5

IS_TRAIN = f"{SPLIT} = {literal(TRAIN)}"
HELD_OUT_SPLIT = f"if({is_in(SPLIT, HELD_OUT_SPLITS)}, {SPLIT}, NULL)"

_COMPARISON_COLUMNS = ("in_baseline", "side")


def psi_severity(psi: str) -> str:
    """Return a SQL expression that maps a PSI value to a severity label using the standard thresholds."""
    thresholds = {
        "stable": PSI_WARNING_THRESHOLD,
        "moderate_shift": PSI_BREACH_THRESHOLD,
    }
    return label_by_upper_bound(
        psi, thresholds, "material_shift", "not_available", inclusive=False
    )


def _psi_term(expected: str, actual: str) -> str:
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def _select_comparison_rows(
    rows: DataFrame, baseline: str, side: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows in the baseline or a comparison group, and the expressions for their group membership."""
    group_exprs = {"in_baseline": f"coalesce({baseline}, false)", "side": side}
    return rows.filter(f"({baseline}) OR ({side}) IS NOT NULL"), group_exprs


def baseline_cuts(
    values: DataFrame, keys: Sequence[str], buckets: int = DECILES
) -> DataFrame:
    """Compute quantile `cuts` for each non-constant baseline, capping the bucket count at its number of distinct values."""
    histogram = checkpoint(aggregate_by(values, [*keys, "value"], copies="count(*)"))
    cuts = compute_quantile_cuts(
        histogram, keys, buckets, of=f"least(entries, {buckets})", weight="copies"
    )
    return select_columns(cuts.filter("entries >= 2"), *keys, "cuts")


def numeric_buckets(
    rows: DataFrame,
    features: Sequence[str],
    baseline: str = IS_TRAIN,
    side: str = HELD_OUT_SPLIT,
    buckets: int = DECILES,
) -> DataFrame:
    """Count rows per feature, group and bucket. The bucket is null for missing values and constant baselines."""
    rows, group_exprs = _select_comparison_rows(rows, baseline, side)
    cuts = baseline_cuts(
        melt_non_null_values(rows.filter(baseline), features), ["feature"], buckets
    )
    bucket_expr = f"if(value IS NULL OR cuts IS NULL, NULL, {bucketize('value', 'cuts', buckets - 1)})"
    bucketed = with_columns(
        join_lookup(
            melt_numeric(rows, features, **group_exprs), cuts, ["feature"], "left"
        ),
        bucket=bucket_expr,
    )
    return aggregate_by(
        bucketed,
        ["feature", *_COMPARISON_COLUMNS, "bucket"],
        copies="count(*)",
        missing="count_if(value IS NULL)",
    )


def categorical_buckets(
    rows: DataFrame,
    features: Sequence[str],
    baseline: str = IS_TRAIN,
    side: str = HELD_OUT_SPLIT,
    own_buckets: int = MAX_UNBINNED_LEVELS,
) -> DataFrame:
    """Count rows per feature, group and bucket, collapsing all but the most frequent baseline levels into 'Other'."""
    rows, group_exprs = _select_comparison_rows(rows, baseline, side)
    melted = melt(
        rows,
        {name: f"string({quoted(name)})" for name in features},
        ("feature", "text"),
        **group_exprs,
    )
    level_counts = aggregate_by(
        melted, ["feature", *_COMPARISON_COLUMNS, "text"], copies="count(*)"
    )
    level_counts = with_columns(checkpoint(level_counts), level=segment_label("text"))
    frequencies = aggregate_by(
        level_counts.filter("in_baseline"),
        ["feature", "level"],
        frequency="sum(copies)",
    )
    top_levels = top_k(frequencies, ["feature"], "frequency DESC", "level", own_buckets)
    bucketed = with_columns(
        join_lookup(level_counts, top_levels, ["feature", "level"], "left"),
        bucket="nvl2(frequency, level, 'Other')",
    )
    missing_count_expr = "sum(if(text IS NULL, copies, 0))"
    return aggregate_by(
        bucketed,
        ["feature", *_COMPARISON_COLUMNS, "bucket"],
        copies="sum(copies)",
        missing=missing_count_expr,
    )


def compute_bucket_counts(
    rows: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
    baseline: str = IS_TRAIN,
    side: str = HELD_OUT_SPLIT,
) -> DataFrame:
    """Compute numeric and categorical bucket counts as one small table that feeds all drift reports."""
    specs_by_type = {
        "numeric": (numeric_buckets, numeric_features),
        "categorical": (categorical_buckets, categorical_features),
    }

    def compute_counts_for_type(feature_type: str) -> DataFrame:
        count_fn, features = specs_by_type[feature_type]
        return with_columns(
            count_fn(rows, features, baseline, side),
            bucket="string(bucket)",
            feature_type=literal(feature_type),
        )

    feature_types = [
        feature_type
        for feature_type, (_, features) in specs_by_type.items()
        if features
    ]
    return checkpoint(
        stack(
            map_concurrently(
                rows.sparkSession, compute_counts_for_type, feature_types
            ).values()
        )
    )


def compute_psi_bins(counts: DataFrame, key: str = "feature") -> DataFrame:
    """Compute each bucket's PSI contribution per comparison group, omitting groups with no values or no baseline."""
    counts = counts.filter("bucket IS NOT NULL")
    expected = aggregate_by(
        counts.filter("in_baseline"), [key, "bucket"], expected="sum(copies)"
    )
    actual = select_columns(
        counts.filter("side IS NOT NULL"), key, "side", "bucket", actual="copies"
    )
    expected_per_group = (
        select_columns(actual, key, "side").distinct().join(expected, key)
    )
    aligned = aggregate_by(
        stack([expected_per_group, actual]).repartition(key, "side"),
        [key, "side", "bucket"],
        reference_count="coalesce(sum(expected), 0)",
        comparison_count="coalesce(sum(actual), 0)",
    )
    shares = with_columns(
        aligned,
        expected=ratio(
            "reference_count", f"sum(reference_count) {over([key, 'side'])}"
        ),
        actual=ratio(
            "comparison_count", f"sum(comparison_count) {over([key, 'side'])}"
        ),
    )
    clipped_shares = (
        f"greatest({share}, {literal(MIN_BUCKET_SHARE)})"
        for share in ("expected", "actual")
    )
    return with_columns(
        shares.filter("expected IS NOT NULL"),
        psi_contribution=_psi_term(*clipped_shares),
    ).drop("expected", "actual")


def summarise_drift(counts: DataFrame) -> DataFrame:
    """Summarise `compute_bucket_counts` output into PSI, severity, missing rates and an action per feature and group."""
    missing_pct = percent("sum(missing)", "sum(copies)")
    comparison_stats = aggregate_by(
        counts.filter("side IS NOT NULL"),
        ["feature", "side", "feature_type"],
        row_count="sum(copies)",
        comparison_missing_pct=missing_pct,
    )
    psi_values = aggregate_by(
        compute_psi_bins(counts), ["feature", "side"], psi="sum(psi_contribution)"
    )
    baseline_stats = aggregate_by(
        counts.filter("in_baseline"), ["feature"], reference_missing_pct=missing_pct
    )
    action_conditions = {
        "escalate": "severity = 'material_shift'",
        "monitor_closely": "severity = 'moderate_shift'",
        "investigate_missingness": f"abs(comparison_missing_pct - reference_missing_pct) >= {MISSINGNESS_GAP_POINTS}",
    }
    return select_columns(
        combine_by_key(["feature", "side"], comparison_stats, psi_values).join(
            baseline_stats, "feature", "left"
        ),
        "feature",
        "side",
        "row_count",
        "feature_type",
        "psi",
        severity=psi_severity("psi"),
        reference_missing_pct="reference_missing_pct",
        comparison_missing_pct="comparison_missing_pct",
        recommended_action=case_when(action_conditions, "none"),
    )


def action_register(summary: DataFrame) -> DataFrame:
    """Filter `summarise_drift` output to the rows that require follow-up."""
    return summary.filter("recommended_action != 'none'")


def get_max_drift(summary: DataFrame) -> DataFrame:
    """Return each feature's maximum PSI in `summarise_drift` output and the comparison group where it occurs."""
    max_drift = aggregate_by(
        summary,
        ["feature", "feature_type"],
        max_psi="max(psi)",
        worst_side="min_by(side, struct(-psi, side)) FILTER (WHERE psi IS NOT NULL)",
    )
    return with_columns(max_drift, severity=psi_severity("max_psi"))


def _compute_psi_within_range(
    value_counts: DataFrame, comparison_splits: Sequence[str]
) -> DataFrame:
    """Compute PSI over the baseline's decile bins, excluding values outside its range. Empty bins get a share of 0.0001.

    `value_counts` holds each value's baseline count in n0 and its counts for the comparison splits in n1, n2, ...
    """
    edges = compute_quantile_cuts(
        value_counts.filter("n0 > 0"), ["feature"], weight="n0"
    ).filter("size(cuts) > 0")
    in_range = join_lookup(value_counts, edges, ["feature"]).filter(
        "value BETWEEN lowest AND highest"
    )
    count_aggs = {
        f"n{index}": f"sum(n{index})" for index in range(len(comparison_splits) + 1)
    }
    bins = aggregate_by(
        with_columns(in_range, bucket=bucketize("value", "cuts", DECILES - 1)),
        ["feature", "bucket"],
        **count_aggs,
    )
    shares = with_columns(
        bins,
        **{
            column: ratio(column, f"sum({column}) {over(['feature'])}")
            for column in count_aggs
        },
    )
    psi_terms = (
        {
            "split": literal(name),
            "term": _psi_term(
                "if(n0 = 0, 1e-4, n0)", f"if(n{index} = 0, 1e-4, n{index})"
            ),
        }
        for index, name in enumerate(comparison_splits, 1)
    )
    return aggregate_by(
        explode_variants(shares, psi_terms, "feature"),
        ["feature", "split"],
        psi="sum(term)",
    )


def compute_distribution_shift(
    rows: DataFrame,
    features: Sequence[str] = MEASURE_COLUMNS,
    split_column: str = SPLIT,
    baseline: str = TRAIN,
    comparison_splits: Sequence[str] = HELD_OUT_SPLITS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic, its asymptotic p-value and PSI for each split against the baseline."""
    splits = [baseline, *comparison_splits]
    split_conditions = {
        f"n{index}": f"{quoted(split_column)} = {literal(name)}"
        for index, name in enumerate(splits)
    }
    histograms = Histograms(
        rows.filter(is_in(quoted(split_column), splits)), features, split_conditions
    )

    def ecdf_expr(count_column: str) -> str:
        return ratio(f"{count_column}_before + {count_column}", f"{count_column}_total")

    ecdf_differences = (
        {
            "split": literal(name),
            "n": f"n{index}",
            "gap": f"abs({ecdf_expr('n0')} - {ecdf_expr(f'n{index}')})",
        }
        for index, name in enumerate(comparison_splits, 1)
    )
    keys = ["feature", "split"]
    ks_stats = aggregate_by(
        explode_variants(
            histograms.cumulative_counts(), ecdf_differences, "feature", "value", "n0"
        ),
        keys,
        m="sum(n0)",
        n="sum(n)",
        train_mean=ratio("sum(value * n0)", "sum(n0)"),
        comparison_mean=ratio("sum(value * n)", "sum(n)"),
        ks_statistic="max(gap)",
    )
    feature_split_pairs = create_small_df(
        rows.sparkSession,
        product(features, comparison_splits),
        "feature string, split string",
    )
    return select_columns(
        combine_by_key(
            keys,
            feature_split_pairs,
            ks_stats,
            _compute_psi_within_range(histograms.counts(), comparison_splits),
        ),
        *keys,
        train_count="coalesce(m, 0)",
        comparison_count="coalesce(n, 0)",
        train_mean="train_mean",
        comparison_mean="comparison_mean",
        ks_statistic="ks_statistic",
        ks_p_value=kolmogorov_p_value(
            f"ks_statistic * sqrt({ratio('double(m) * n', 'm + n')})"
        ),
        psi="psi",
    )
