"""DataFrame transformation helpers. Keyword arguments map column names to SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from lendgauge.errors import MissingInputError
from lendgauge.functions.numbers import finite_or_null
from lendgauge.functions.syntax import array_of, literal, quoted, struct_of
from lendgauge.functions.text import segment_label


def _to_aliased_columns(columns: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items()]


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def select_columns(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` columns, followed by the computed `columns`."""
    return rows.selectExpr(
        *map(quoted, kept),
        *(f"{sql} AS {quoted(name)}" for name, sql in columns.items()),
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by `keys` and aggregate. Without keys, return exactly one row."""
    return rows.groupBy(*map(quoted, keys)).agg(*_to_aliased_columns(aggregations))


def melt(
    rows: DataFrame,
    values: Mapping[str, str],
    output_columns: tuple[str, str],
    /,
    *kept: str,
    **columns: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, with its name and value in `output_columns`."""
    id_exprs = {name: quoted(name) for name in kept} | columns
    if not values:
        return select_columns(
            rows.limit(0), **id_exprs, **dict.fromkeys(output_columns, "string(NULL)")
        )
    return rows.unpivot(
        _to_aliased_columns(id_exprs), _to_aliased_columns(values), *output_columns
    )


def melt_numeric(
    rows: DataFrame, features: Iterable[str], /, *kept: str, **columns: str
) -> DataFrame:
    """Unpivot numeric columns to (feature, value). Values are finite doubles or null, with -0.0 normalised to 0."""
    values = {
        name: finite_or_null(f"double({quoted(name)})") + " + 0D" for name in features
    }
    long_df = melt(rows, values, ("feature", "value"), *kept, **columns)
    return long_df if values else with_columns(long_df, value="double(value)")


def melt_segments(
    rows: DataFrame, segments: Iterable[str], /, *kept: str, **columns: str
) -> DataFrame:
    """Unpivot columns of any type to (segment_column, segment_value), replacing null with 'Missing'."""
    values = {name: segment_label(quoted(name)) for name in segments}
    return melt(rows, values, ("segment_column", "segment_value"), *kept, **columns)


def explode_variants(
    rows: DataFrame, variants: Iterable[Mapping[str, str]], *kept: str
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define the same output columns."""
    return rows.selectExpr(
        *map(quoted, kept), f"inline({array_of(map(struct_of, variants))})"
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with `stack`, adding a leading column that identifies each row's source."""
    return stack(
        df.selectExpr(f"{literal(name)} AS {quoted(label_column)}", "*")
        for name, df in dfs.items()
    )


def combine_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge DataFrames that each have at most one row per key. Null keys match, and `keys` may be empty."""
    union_df = stack(dfs)
    aggregations = {
        name: f"any_value({quoted(name)}, true)"
        for name in union_df.columns
        if name not in keys
    }
    return aggregate_by(union_df, keys, **aggregations)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metadata from local records and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def get_numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise MissingInputError listing any missing columns."""
    existing_columns = set(rows.columns)
    if missing_columns := [
        name for name in required_columns if name not in existing_columns
    ]:
        raise MissingInputError(
            f"{table_name} lacks the required columns {missing_columns}."
        )
    return rows
