"""Arithmetic expressions that return null instead of raising an error when the result is undefined."""

from collections.abc import Mapping, Sequence

from lendgauge.functions.syntax import literal, quoted


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the result is undefined."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def divide_if_positive(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null unless the denominator is positive."""
    return f"if({denominator} > 0, {ratio(numerator, denominator)}, NULL)"


def percent(numerator: str, denominator: str) -> str:
    """Return an unrounded percentage, or null if the denominator is zero."""
    return ratio(f"100 * ({numerator})", denominator)


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def total(value: str) -> str:
    """Sum an expression, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def has_valid_label(target_col: str) -> str:
    """Check whether `target_col` contains a valid binary label (0 or 1)."""
    return f"{quoted(target_col)} IN (0, 1)"


def label_by_upper_bound(
    value: str,
    upper_bounds: Mapping[str, float],
    overflow_label: str,
    null_label: str | None,
    inclusive: bool = True,
) -> str:
    """Return the label of the first upper bound that the value falls within."""
    operator = "<=" if inclusive else "<"
    branches = " ".join(
        f"WHEN {value} {operator} {literal(float(bound))} THEN {literal(label)}"
        for label, bound in upper_bounds.items()
    )
    return f"CASE WHEN {value} IS NULL THEN {literal(null_label)} {branches} ELSE {literal(overflow_label)} END"


def bucketize(value: str, boundaries: str, max_boundaries: int) -> str:
    """Return the bucket number: 1 plus the count of boundaries below the value, so buckets are right-closed.

    The comparisons are unrolled because a higher-order function over the array would disable code generation.
    """
    return " + ".join(
        [
            "1",
            *(
                flag(f"get({boundaries}, {index}) < {value}")
                for index in range(max_boundaries)
            ),
        ]
    )


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum expressions as a balanced binary tree to keep the query plan shallow."""
    mid = len(terms) // 2
    return (
        f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
