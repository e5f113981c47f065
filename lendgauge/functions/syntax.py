"""Builders for SQL identifiers, literals and clauses."""

import math
from collections.abc import Iterable, Mapping, Sequence

Scalar = str | float | bool | None


def quoted(name: str) -> str:
    """Quote and escape a column name so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Build a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: Scalar) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape "${...}" to prevent Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def array_of(exprs: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(exprs)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build a predicate that checks whether `value` is one of the given literals."""
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def case_when(
    conditions_by_result: Mapping[Scalar, str], otherwise: Scalar = None
) -> str:
    """Build a CASE expression that returns the first literal whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for result, condition in conditions_by_result.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_values(
    value: str, mapping: Mapping[Scalar, Scalar], otherwise: str = "NULL"
) -> str:
    """Look up `value` in a mapping of literals, falling back to the `otherwise` expression."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END" if mapping else otherwise


def over(partition_by: Sequence[str], order_by: str = "") -> str:
    """Build an OVER clause. With `order_by`, the window frame runs from the first row to the current row."""
    partition_clause = (
        f"PARTITION BY {column_list(partition_by)}" if partition_by else ""
    )
    order_clause = f" ORDER BY {order_by} ROWS UNBOUNDED PRECEDING" if order_by else ""
    return f"OVER ({partition_clause}{order_clause})"


def month_start(timestamp_col: str) -> str:
    """Truncate `timestamp_col` to the first day of its calendar month."""
    return f"trunc(date({quoted(timestamp_col)}), 'month')"
