"""Imputation, clipping, power transformation and standardisation of numeric features.

The training data is scanned once by `compute_value_histogram`, and all statistics are fitted from that histogram.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import IntegrityError
from lendgauge.functions.numbers import finite_or_null, total
from lendgauge.functions.syntax import literal, is_in, quoted, map_values
from lendgauge.operators.batches import coalesce_batches
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    aggregate_by,
    create_small_df,
)
from lendgauge.operators.profiling import value_counts
from lendgauge.operators.quantiles import compute_order_statistics
from lendgauge.session import checkpoint

CLIP_PERCENTILES = (1, 99)

# The power grid search evaluates this many points on each side of the centre and refines down to the minimum spacing.
_GRID_POINTS = 16
_MIN_GRID_SPACING = 0.002
_INITIAL_GRID_SPACING = 0.5
_MAX_SEARCH_PASSES = 30
_GRID_CHUNK_BYTES = 2**21


def _box_cox_expr(power: str, log_value: str) -> str:
    """Return SQL for the Box-Cox transform (x ** power - 1) / power, given ln x."""
    return f"if(abs({power}) < 1e-12, {log_value}, try_divide(expm1(({power}) * ({log_value})), {power}))"


class NumericRule(NamedTuple):
    """Fitted parameters for one feature. A feature with no training values has no median and always maps to null."""

    median: float | None = None
    low: float | None = None
    high: float | None = None
    power: float | None = None
    mean: float = 0.0
    deviation: float = 1.0

    def sql(self, column: str) -> str:
        """Return SQL that imputes, clips, applies the Yeo-Johnson transform if a power is set, and standardises."""
        if self.median is None:
            return "double(NULL)"
        imputed = f"coalesce({finite_or_null(f'double({quoted(column)})')}, {literal(self.median)})"
        value = f"least(greatest({imputed}, {literal(self.low)}), {literal(self.high)})"
        if self.power is not None:
            positive_branch = _box_cox_expr(literal(self.power), f"log1p({value})")
            negative_branch = _box_cox_expr(literal(2 - self.power), f"log1p(-{value})")
            value = (
                positive_branch
                if self.low >= 0
                else f"if({value} >= 0, {positive_branch}, -{negative_branch})"
            )
        if (self.mean, self.deviation) != (0, 1):
            value = f"({value} - {literal(self.mean)}) / {literal(self.deviation)}"
        return value


NumericRules = dict[str, NumericRule]


class PowerFit(NamedTuple):
    """A feature's optimal Yeo-Johnson power and the per-row log-likelihood at that power."""

    power: float
    log_likelihood: float


def apply_rules(df: DataFrame, rules: NumericRules) -> DataFrame:
    """Replace each feature with its transformed value."""
    return with_columns(df, **{name: rule.sql(name) for name, rule in rules.items()})


def compute_value_histogram(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the occurrences (`copies`) of each value per feature, including nulls."""
    if not features:
        return create_small_df(
            train_df.sparkSession, [], "feature string, value double, copies bigint"
        )
    numeric_df = select_columns(
        train_df,
        **{name: finite_or_null(f"double({quoted(name)})") for name in features},
    )
    return checkpoint(
        select_columns(
            value_counts(numeric_df, features),
            feature="column_name",
            value="number",
            copies="copies",
        )
    )


def _transform_histogram(histogram: DataFrame, rules: NumericRules) -> DataFrame:
    """Filter the histogram to features that have a rule and apply the rule to each value."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {rule.sql('value')}" for name, rule in rules.items()
    )
    return with_columns(
        histogram.filter(is_in("feature", rules)),
        value=f"CASE feature {cases} END" if rules else "value",
    )


def _weighted_mean(value: str) -> str:
    return f"(sum(copies * {value}) / sum(copies))"


def fit_clipping(
    histogram: DataFrame,
    features: Sequence[str],
    percentiles: tuple[int, int] = CLIP_PERCENTILES,
) -> NumericRules:
    """Fit each feature's exact median and its exact clipping quantiles after median imputation.

    Imputation inserts m copies of the median into the sorted values, so the resulting value at position j is the median
    clamped between the original values at j - m and j. One order-statistics query therefore gives all three statistics.
    """
    row_count = aggregate_by(histogram, cells=total("copies")).first().cells // max(
        len(features), 1
    )
    tail_positions = [divmod((row_count - 1) * pct, 100) for pct in percentiles]
    positions = ["(n - 1) DIV 2", "n DIV 2"]
    for j in (position + offset for position, _ in tail_positions for offset in (0, 1)):
        positions += [
            f"least(greatest({j} - ({row_count} - n), 0), n - 1)",
            f"least({j}, n - 1)",
        ]
    order_stats = compute_order_statistics(
        histogram.filter("value IS NOT NULL"), ["feature"], positions, weight="copies"
    )

    rules = dict.fromkeys(features, NumericRule())
    for row in order_stats.collect():
        lower_middle, upper_middle, *bounds = row.picked
        median = (lower_middle + upper_middle) / 2
        imputed = [
            min(max(median, lower), upper)
            for lower, upper in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        neighbours = zip(imputed[::2], imputed[1::2], tail_positions, strict=True)
        rules[row.feature] = NumericRule(
            median,
            *(a + (b - a) * (remainder / 100) for a, b, (_, remainder) in neighbours),
        )
    return rules


def _box_cox_numpy(power: float, log_values: np.ndarray | float) -> np.ndarray | float:
    return log_values if abs(power) < 1e-12 else np.expm1(power * log_values) / power


def _compute_grid_sums(
    values: np.ndarray, counts: np.ndarray, median: float, centre: float, spacing: float
) -> Iterator[dict]:
    """Yield the partial log-likelihood sums for a batch of one feature's values at each power in the grid.

    Values are transformed relative to the median to keep the variance numerically stable at extreme powers.
    """
    log_values = np.log1p(np.abs(values))
    log_median = math.log1p(abs(median))
    log_ratios = log_values - log_median
    opposite_sign_idx = np.flatnonzero((values >= 0) != (median >= 0))
    shared_sums = {"n": counts.sum(), "signed": counts @ (np.sign(values) * log_values)}
    for point in range(-_GRID_POINTS, _GRID_POINTS + 1):
        power = centre + point * spacing
        branch_power = power if median >= 0 else 2 - power
        with np.errstate(over="ignore", invalid="ignore"):
            y = np.array(_box_cox_numpy(branch_power, log_ratios))
            distances = _box_cox_numpy(
                2 - branch_power, log_values[opposite_sign_idx]
            ) + _box_cox_numpy(branch_power, log_median)
            y[opposite_sign_idx] = -distances * np.exp(-branch_power * log_median)
            moments = {"y": counts @ y, "squares": counts @ (y * y)}
        yield {
            "point": point,
            "power": power,
            "scale": branch_power * log_median,
        } | shared_sums | moments


def _compute_log_likelihoods(
    histogram: DataFrame, rules: NumericRules, grids: Mapping[str, tuple[float, float]]
) -> dict[str, list[float]]:
    """Compute each feature's log-likelihood over its (centre, spacing) grid of powers in a single aggregation."""
    search_params = {name: (rules[name].median, *grid) for name, grid in grids.items()}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _GRID_CHUNK_BYTES):
            sums = []
            for name, params in search_params.items():
                feature_rows = chunk.filter(pc.equal(chunk["feature"], name))
                values, counts = feature_rows["value"].to_numpy(), feature_rows[
                    "copies"
                ].to_numpy().astype(float)
                sums += [
                    {"feature": name} | point_sums
                    for point_sums in _compute_grid_sums(values, counts, *params)
                ]
            yield pa.RecordBatch.from_pylist(sums)

    partial_sums = histogram.filter(is_in("feature", grids)).mapInArrow(
        compute_partial_sums,
        "feature string, point long, power double, scale double, n double, signed double, y double, squares double",
    )
    log_variance = (
        "ln(sum(squares) / sum(n) - pow(sum(y) / sum(n), 2)) + 2 * max(scale)"
    )
    log_likelihood = f"(max(power) - 1) * (sum(signed) / sum(n)) - ({log_variance}) / 2"
    curves = {name: [-math.inf] * (2 * _GRID_POINTS + 1) for name in grids}
    for row in aggregate_by(
        partial_sums.filter("n > 0"), ["feature", "point"], likelihood=log_likelihood
    ).collect():
        if row.likelihood is not None and math.isfinite(row.likelihood):
            curves[row.feature][row.point + _GRID_POINTS] = row.likelihood
    return curves


def fit_powers(histogram: DataFrame, rules: NumericRules) -> dict[str, PowerFit]:
    """Fit the maximum-likelihood Yeo-Johnson power for each feature that is non-constant after imputation and clipping.

    The log-likelihood is concave in the power, so a grid around the best point always brackets the maximum. Each pass
    refines the grids of all features together, and parabolic interpolation around the peak gives the final estimate.
    """
    non_constant_rules = {
        name: rule for name, rule in rules.items() if rule.low != rule.high
    }
    if not non_constant_rules:
        return {}
    transformed_df = _transform_histogram(histogram, non_constant_rules)

    fits = {}
    grids = dict.fromkeys(non_constant_rules, (1.0, _INITIAL_GRID_SPACING))
    for _ in range(_MAX_SEARCH_PASSES):
        for name, curve in _compute_log_likelihoods(
            transformed_df, non_constant_rules, grids
        ).items():
            centre, spacing = grids.pop(name)
            peak_idx = curve.index(max(curve))
            best_power = centre + (peak_idx - _GRID_POINTS) * spacing
            fits[name] = PowerFit(best_power, curve[peak_idx])
            if peak_idx in (0, len(curve) - 1):
                grids[name] = (best_power, spacing * 4)
            elif spacing > _MIN_GRID_SPACING:
                grids[name] = (best_power, spacing / _GRID_POINTS)
            else:
                left, peak, right = curve[peak_idx - 1 : peak_idx + 2]
                shift = (left - right) / (2 * ((left - peak) + (right - peak)))
                fits[name] = PowerFit(
                    best_power + shift * spacing, peak - (left - right) * shift / 4
                )
        if not grids:
            return fits
    raise IntegrityError(
        f"The search for a power did not converge for {sorted(grids)}."
    )


def with_powers(rules: NumericRules, fits: Mapping[str, PowerFit]) -> NumericRules:
    """Return the rules with the fitted power set for each feature in `fits`."""
    return {
        name: rule._replace(power=fits[name].power) if name in fits else rule
        for name, rule in rules.items()
    }


def fit_standardisation(histogram: DataFrame, rules: NumericRules) -> NumericRules:
    """Extend the rules to scale training values to zero mean and, unless constant, unit variance."""
    transformed_df = _transform_histogram(histogram, rules)
    mean_expr = f"if(min(value) = max(value), min(value), {_weighted_mean('value')})"
    means = dict(
        aggregate_by(transformed_df, ["feature"], mean=mean_expr).dropna().collect()
    )
    squared_diff = f"pow(value - {map_values('feature', means)}, 2)"
    stddevs = dict(
        aggregate_by(
            transformed_df,
            ["feature"],
            deviation=f"sqrt({_weighted_mean(squared_diff)})",
        ).collect()
    )
    return rules | {
        name: rules[name]._replace(mean=means[name], deviation=stddevs[name] or 1.0)
        for name in means
    }


def rules_to_table(spark: SparkSession, rules: NumericRules) -> DataFrame:
    """Convert the rules to a DataFrame that can be saved for later scoring."""
    schema = ", ".join(
        ["feature string", *(f"{field} double" for field in NumericRule._fields)]
    )
    return create_small_df(
        spark, [(name, *rule) for name, rule in rules.items()], schema
    )


def rules_from_table(table: DataFrame) -> NumericRules:
    """Load the rules from a table produced by `rules_to_table`."""
    return {
        row.feature: NumericRule(*(row[field] for field in NumericRule._fields))
        for row in table.collect()
    }
