"""Type inference for string columns, based on all of their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import case_when, literal, is_in, quoted
from lendgauge.functions.text import parse_integer, parse_number, trim_whitespace
from lendgauge.operators.frames import with_columns, melt, select_columns, aggregate_by

# Lowercase tokens that represent a missing value in spreadsheet exports.
NULL_TOKENS = ("", "nan", "null", "na", "n/a", "<na>", "none")

VALUE_KINDS = ("missing", "integer", "decimal", "boolean", "text")
KIND_COUNT_COLUMNS = tuple(f"{kind}_count" for kind in VALUE_KINDS)

# The narrowest type that fits all values counted in `KIND_COUNT_COLUMNS`; null if every value is missing.
INFERRED_TYPE_EXPR = case_when(
    {
        "string": "text_count > 0 OR (boolean_count > 0 AND integer_count + decimal_count > 0)",
        "boolean": "boolean_count > 0",
        "double": "decimal_count > 0",
        "bigint": "integer_count > 0",
    }
)


def _parse_boolean(text: str) -> str:
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


_PARSERS = {"bigint": parse_integer, "double": parse_number, "boolean": _parse_boolean}


def cast_cell(cell_expr: str, inferred_type: str | None) -> str:
    """Build SQL that casts a cell to the inferred type. Null tokens become null; other string values are unchanged."""
    if inferred_type in _PARSERS:
        return _PARSERS[inferred_type](trim_whitespace(cell_expr))
    return f"if({is_in(f'lower({trim_whitespace(cell_expr)})', NULL_TOKENS)}, NULL, {cell_expr})"


def count_value_kinds(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `KIND_COUNT_COLUMNS` and `inferred_type` from the non-null `cell` values of each group."""
    conditions = {
        "missing": is_in("lower(cell)", NULL_TOKENS),
        "integer": f"{parse_integer('cell')} IS NOT NULL",
        "decimal": f"{parse_number('cell')} IS NOT NULL",
        "boolean": f"{_parse_boolean('cell')} IS NOT NULL",
        "text": "cell IS NOT NULL",
    }
    kinds_df = select_columns(
        with_columns(cells_df, cell=trim_whitespace("cell")),
        *keys,
        kind=case_when(conditions),
    )
    counts_df = aggregate_by(
        kinds_df,
        keys,
        **{
            f"{kind}_count": f"count_if(kind = {literal(kind)})" for kind in VALUE_KINDS
        },
    )
    return with_columns(counts_df, inferred_type=INFERRED_TYPE_EXPR)


def cast_inferred_columns(text: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns that are entirely numeric or entirely boolean. Inference takes one full scan."""
    if not columns:
        return text
    cells_df = melt(text, {name: quoted(name) for name in columns}, ("name", "cell"))
    inferred_types = dict(
        count_value_kinds(cells_df, ["name"]).select("name", "inferred_type").collect()
    )
    return with_columns(
        text,
        **{
            name: cast_cell(quoted(name), dtype)
            for name, dtype in inferred_types.items()
            if dtype in _PARSERS
        },
    )
